import pytest
from helpers import check_against_sql

from quarry.plans import campaign as c


@pytest.mark.parametrize("query,sql,keys", [
    (c.weather_daily_celsius, c.DAILY_CELSIUS_SQL, 2),
    (c.campaign_weather_table, c.SPEND_WITH_WEATHER_SQL, None),
    (c.campaign_table_update_delete, c.UPDATED_SPEND_WEATHER_SQL, None),
    (c.spend_by_year_channel, c.SPEND_BY_YEAR_CHANNEL_SQL, 2),
    (c.campaign_running_cost, c.RUNNING_COST_SQL, 3),
    (c.campaign_recency_bands, c.RECENCY_BANDS_SQL, 2),
    (c.channel_cost_share, c.CHANNEL_COST_SHARE_SQL, 2),
    (c.channel_cost_percentiles, c.CHANNEL_COST_PERCENTILES_SQL, 1),
    (c.campaign_top_cost_days, c.TOP_COST_DAYS_SQL, 1),
    (c.campaign_channel_lists, c.CAMPAIGN_CHANNEL_LISTS_SQL, 1),
])
def test_against_sql(spark, sf01, query, sql, keys):
    check_against_sql(spark, sf01, query, sql, keys, tol=1e-9)


def test_odd_tables(spark, odd):
    for q in (c.weather_daily_celsius, c.campaign_table_update_delete, c.campaign_running_cost,
              c.channel_cost_percentiles, c.campaign_top_cost_days):
        q(spark, odd).collect()


def test_update_with_null_condition_leaves_row(spark):
    df = spark.createDataFrame([(1, None), (2, 30.0), (3, 10.0)], "id int, t double")
    out = c.update_rows(df.withColumn("lab", c.F.lit("x")), {"lab": c.F.lit("hot")},
                        c.F.col("t") > 25)
    assert sorted((r["id"], r["lab"]) for r in out.collect()) == [(1, "x"), (2, "hot"), (3, "x")]
    kept = c.delete_rows(df, c.F.col("t") > 25)
    assert sorted(r["id"] for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_weather_rule_change(spark, request, folder):
    check_against_sql(spark, request.getfixturevalue(folder), c.weather_rule_change, c.RULE_CHANGE_SQL)


def test_a_changed_rule_file_takes_effect(spark, sf001, tmp_path):
    old, new = tmp_path / "old.py", tmp_path / "new.py"
    old.write_text("def mood(c):\n    return None\n")
    new.write_text("import math\nLOW = 1\ndef mood(c):\n    return None if c is None or math.floor(c) < LOW else 'fine'\n")
    change = lambda: {r.new_label for r in c.weather_rule_change(spark, sf001, str(old), str(new), "mood").collect()}
    assert change() == {"fine"}
    new.write_text(new.read_text().replace("fine", "mild"))
    assert change() == {"mild"}
    old.write_text(new.read_text())
    assert change() == set()
