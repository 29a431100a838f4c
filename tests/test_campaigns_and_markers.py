"""Campaign metadata, progress markers and stored tables, each with its expected rows written out.

All URLs, campaign ids, response bodies and pools are made up for the tests.
"""

from datetime import datetime
from decimal import Decimal

from lpretain import schemas
from lpretain.sources import markers
from lpretain.sources.tables import write_text_table
from lpretain.operators.staging import stage_campaigns, stage_swaps

EARLY, LATE = datetime(2024, 1, 1), datetime(2024, 1, 2)


def _tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


WIDE = "9" * 78
LISTS = [
    ("o1", EARLY, '[{"id": "replaced"}]'),
    ("o1", LATE, '[{"id": "c1", "startTimestamp": 1704067200, "endTimestamp": "1704153600", "amount": ' + WIDE + ', '
                 '"params": {"symbolRewardToken": " cUSD\\u20ac", "decimalsRewardToken": 18}, '
                 '"dailyRewardsBreakdown": [{"value": 12.50, "token": {"symbol": "CELO"}}, {"value": 1, "token": {"symbol": "X"}}]}, '
                 '{"id": null, "amount": "7", "params": null, "dailyRewardsBreakdown": []}, '
                 '{"id": "c1", "amount": "8"}, {"amount": "9"}]'),
    ("o2", LATE, '{"error": "not a list"}'),
    ("o3", LATE, "[]"),
    ("o4", LATE, '[{"id": "c1", "amount": 1}]'),
    ("o5", LATE, r'[{"id": "say \"1.50\", -2", "amount": -0.123456789012345678901, "params": {"decimalsRewardToken": 1E+2}}]'),
]
FLAT = [
    ("o1", 0, "c1", "1704067200", "1704153600", WIDE, " cUSD€", "18", "12.50", "CELO"),
    ("o1", 1, None, None, None, "7", None, None, None, None),
    ("o1", 3, None, None, None, "9", None, None, None, None),
    ("o4", 0, "c1", None, None, "1", None, None, None, None),
    ("o5", 0, 'say "1.50", -2', None, None, "-0.123456789012345678901", None, "1E+2", None, None),
]


def _lists(spark):
    return spark.createDataFrame(LISTS, "opportunity_id string, fetched_at timestamp, body string")


def test_stored_campaigns_are_typed(spark):
    rows = [
        ("c1", "o1", "1704067200.0", "1704456000", "000" + WIDE, "cUSD", "18.0", "0.0000005", "CELO"),  # 4.5 days
        ("c2", "None", "", "1704456000", "12.0", "None", "6", "1.2345674", ""),
        ("c2", "None", "", "1704456000", "12.0", "None", "6", "1.2345674", ""),
        ("None", "o1", "1", "2", "3", "a", "4", "5", "b"), (None, "o1", "1", "2", "3", "a", "4", "5", "b"),
    ]
    untimed = ("c2", None, None, 1704456000, "12", None, 6, Decimal("1.234567"), None, None)
    typed = stage_campaigns(spark.createDataFrame(rows, schemas.STORED_CAMPAIGNS))
    assert _tuples(typed) == [("c1", "o1", 1704067200, 1704456000, WIDE, "cUSD", 18, Decimal("0.000001"), "CELO", 5), untimed, untimed]


def test_swaps_are_typed(spark):
    row = (5, "0xAB", 1, 2, 1704067200, "celo", "0xPOOL", "0xSENDER", "0xTO", "-" + WIDE, WIDE, "79228162514264337593543950336", "0", -887272)
    swaps = spark.createDataFrame([row], "block_number long, transaction_hash string, transaction_index long, log_index long, timestamp long, "
                                  "chain_name string, pool_address string, sender string, recipient string, amount0 string, amount1 string, "
                                  "sqrt_price_x96 string, liquidity string, tick long")
    staged = stage_swaps(swaps)
    assert staged.columns[4] == "block_timestamp"
    assert tuple(staged.first()) == (*row[:6], "0xpool", "0xsender", "0xto", *row[9:])


MARKED = [
    ("decode", "celo", "0xAA", 50, LATE), ("decode", "celo", "0xaa", 90, EARLY),  # the later write wins, not the greater block
    ("ingest", "celo", "0xaa", 70, EARLY), ("ingest", "celo", "0xAa", 75, EARLY),  # written at once: the greater block
    ("decode", "base", "0xaa", 5, LATE), ("other", "celo", "0xbb", 6, LATE),
]


def test_markers_are_found_for_every_landed_pool(spark):
    logs = spark.createDataFrame([("celo", "0xAA"), ("celo", "0xaa"), ("celo", "0xBB")], "chain_name string, pool_address string")
    found = markers.watermark_lookup(logs, spark.createDataFrame(MARKED, schemas.MARKERS))
    assert _tuples(found) == [("decode", "celo", "0xaa", 50), ("decode", "celo", "0xbb", -1), ("ingest", "celo", "0xaa", 75), ("ingest", "celo", "0xbb", -1)]
    assert {r["last_block"] for r in markers.watermark_lookup(logs, spark.createDataFrame([], schemas.MARKERS)).collect()} == {-1}


def test_written_markers_replace_those_of_their_pool_only(spark):
    written = spark.createDataFrame([("celo", "0xAa", 40), ("celo", "0xBB", 8)], "chain_name string, pool_address string, last_block long")
    rows = markers.upsert_markers(spark.createDataFrame(MARKED, schemas.MARKERS), written, "decode").collect()
    kept = sorted(tuple(r) for r in rows if r["updated_at"] <= LATE)
    assert kept == sorted(MARKED[2:])
    # A lower block is written too: whoever writes a marker may step back.
    assert sorted(tuple(r)[:4] for r in rows if r["updated_at"] > LATE) == [("decode", "celo", "0xaa", 40), ("decode", "celo", "0xbb", 8)]


def test_text_tables_are_created_appended_and_replaced(spark, scratch):
    path = f"{scratch}/table"
    empty = spark.createDataFrame([], "Id long, note string")

    def rows():
        return _tuples(spark.read.parquet(path))

    write_text_table(empty, path, "append")
    assert spark.read.parquet(path).dtypes == [("id", "string"), ("note", "string")] and rows() == []
    write_text_table(spark.createDataFrame([(1, "a"), (2, None)], empty.schema), path, "append")
    write_text_table(spark.createDataFrame([(1, "a")], empty.schema), path, "append")
    assert rows() == [("1", "a"), ("1", "a"), ("2", None)]
    write_text_table(spark.createDataFrame([(3, "")], empty.schema), path, "overwrite")
    assert rows() == [("3", "")]
    write_text_table(empty, path, "overwrite")
    assert rows() == []
