"""Decoding, header handling and classification on invented logs."""

from pyspark.sql import functions as F

from lpretain.operators import decode, staging
from lpretain.operators.staging import position_key_of
from lpretain.schemas import BLOCK_HEADERS, CHAIN_LOGS
from lpretain.sources import bronze
from tests.logbuilder import Landing, addr, word


def test_position_key_example(spark):
    df = spark.createDataFrame([("celo", addr(1), addr(10), -60, 60)], "c string, p string, o string, l long, u long")
    key = df.select(position_key_of(*[F.col(c) for c in df.columns])).first()[0]
    assert key == "c96479cd2a9cd2be63da774f7f5263d6"


def test_decoders(spark):
    land = Landing()
    land.mint(5, owner=33, amount=2**128 - 1, lower=-887220, upper=887220, sender=44)
    land.burn(6, owner=33, amount=2**128 - 1, lower=-887220, upper=887220)
    land.swap(7, amount0=-1, amount1=-(2**255), price=2**160 - 1, liquidity=2**128 - 1, tick=-887220)
    land.initialize(8, price=79228162514264337593543950336, tick=-5)
    land.initialize(9, price=1, tick=7, old_hash=True)
    land.raw(10, "0x" + "ab" * 32, "0x" + word(1) * 40)
    logs, headers = land.frames(spark)
    timed = decode.timed_logs(bronze.normalize_logs(logs), bronze.dedupe_headers(headers))
    m = decode.decode_mint(timed).first()
    assert (m["owner"], m["sender"], m["tick_lower"], m["tick_upper"]) == (addr(33), addr(44), -887220, 887220)
    assert (m["amount"], m["amount0"], m["amount1"]) == (str(2**128 - 1), str(2 * (2**128 - 1)), str(3 * (2**128 - 1)))
    s = decode.decode_swap(timed).first()
    assert (s["amount0"], s["amount1"], s["sqrt_price_x96"], s["liquidity"], s["tick"]) == (
        "-1", str(-(2**255)), str(2**160 - 1), str(2**128 - 1), -887220)
    inits = sorted(decode.decode_initialize(timed).collect(), key=lambda r: r["block_number"])
    assert [(r["sqrt_price_x96"], r["tick"]) for r in inits] == [("79228162514264337593543950336", -5), ("1", 7)]
    names = {r["block_number"]: r["event_name"] for r in decode.event_classify(logs).collect()}
    assert names == {5: "Mint", 6: "Burn", 7: "Swap", 8: "Initialize", 9: "Initialize", 10: None}
    events = staging.lp_events_from_logs(timed)
    assert sorted(r["liquidity_delta"] for r in events.collect()) == sorted([str(2**128 - 1), str(-(2**128 - 1))])


def test_headers_and_copies(spark):
    logs = [
        ("9", "0xa", "1", "1", addr(1), "0x" + "11" * 32, "", "None", None, "0x", "celo", addr(1)),
        ("0x9", "0xa", "nan", "0x1", addr(1), "0x" + "11" * 32, None, None, "", "0x", "celo", addr(1)),
        ("10", "0xb", "2.0", "2.0", addr(1), "0x" + "11" * 32, None, None, None, "0x", "celo", addr(1)),
        ("11", "0xc", "3", "3", addr(1), "0x" + "11" * 32, None, None, None, "0x", "celo", addr(1)),
        ("bad", "0xd", "4", "4", addr(1), "0x" + "11" * 32, None, None, None, "0x", "celo", addr(1)),
    ]
    heads = [("9", "100", "celo"), ("0x9", "100", "celo"), ("10", "110", "celo"), ("10", "105", "celo")]
    logs_df = spark.createDataFrame(logs, CHAIN_LOGS)
    heads_df = spark.createDataFrame(heads, BLOCK_HEADERS)
    h = {r["number"]: r["timestamp"] for r in bronze.dedupe_headers(heads_df).collect()}
    assert h == {9: 100, 10: 105}
    deduped = bronze.dedupe_logs(logs_df).collect()
    assert len(deduped) == 3
    nine = [r for r in deduped if r["block_number"] == 9][0]
    assert nine["transaction_index"] == 1 and nine["topic1"] is None and nine["topic2"] is None
    joined = decode.log_block_join(bronze.normalize_logs(logs_df), bronze.dedupe_headers(heads_df), None).collect()
    assert [r["block_number"] for r in joined] == [9, 10]
    q = {r["block_number"]: r["reason"] for r in decode.log_quarantine(logs_df, bronze.dedupe_headers(heads_df)).collect()}
    assert q == {"11": "no_header", "bad": "bad_number"}


def test_log_block_join_chain_order(spark, data_dir):
    import os

    from lpretain import jobs

    rows = jobs.log_block_join(spark, os.path.join(data_dir, "odd")).select(
        "chain_name", "pool_address", "block_number", "log_index").collect()
    assert rows
    for a, b in zip(rows, rows[1:]):
        if (a.chain_name, a.pool_address) == (b.chain_name, b.pool_address):
            assert (a.block_number, a.log_index) < (b.block_number, b.log_index)
