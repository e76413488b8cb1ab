"""Label of a Celsius temperature: below zero is cold."""


def label(celsius):
    if celsius is None:
        return None
    return "Brrrr!" if celsius < 0 else "Not really"
