"""Label of a Celsius temperature: below zero is cold, above 25 degrees is hot."""

HOT = 25


def label(celsius):
    if celsius is None:
        return None
    if celsius > HOT:
        return "Too hot!"
    return "Brrrr!" if celsius < 0 else "Not really"
