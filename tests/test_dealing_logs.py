"""Whole logs are shuffled over more tasks the larger their table is, and come out as they went in.

All logs are made up for the tests.
"""

from pyspark.sql import functions as F

from lpretain.operators import decode
from lpretain.plans import ingest
from lpretain.sources.bronze import LOG_ID, deal_logs, dedupe_headers, dedupe_logs, normalize_logs
from lpretain.sources.tables import Store
from tests.logbuilder import Landing

# As many partitions as a table of some gigabytes has when it is read.
PARTS = 10


def landed(spark):
    made = Landing()
    for block in range(1, 201):
        made.mint(block, owner=block, amount=block)
    logs, headers = made.frames(spark)
    return logs.repartition(PARTS), headers


def tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_any_text_survives(spark):
    # Malformed on purpose: upper case, odd lengths, no prefix, other characters.
    odd = ["0x", "0x0a", "0xab12", "0xAB12", "0Xab", "0xabc", "0x0", "ab12", "0xzz", "0xab\n", " 0xab", "", "0x-1", "é", None, "0x" + "0f" * 5000]
    rows = [("celo", n, 1, text, text, text) for n, text in enumerate(odd)] + [("celo", 1, 1, "0x0a", None, "0X")] * 2
    logs = spark.createDataFrame(rows, "chain_name string, block_number bigint, log_index bigint, topic0 string, data string, transaction_hash string")
    dealt = deal_logs(logs, LOG_ID, logs)
    assert dealt.schema == logs.schema
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, logs.collect()))


def test_timed_and_deduped_logs_use_more_tasks_for_larger_tables(spark):
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    logs, headers = landed(spark)
    for result in (decode.timed_logs(normalize_logs(logs), dedupe_headers(headers)), dedupe_logs(logs)):
        assert result.count() == 200
        assert tasks(result) > 2 * own


def test_load_uses_more_tasks_for_larger_tables(spark, scratch):
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = Store(spark, scratch)
    ingest.incremental_ingest(store, *landed(spark))
    loaded = ingest.bronze_logs(store)
    assert loaded.count() == 200
    assert loaded.select(F.input_file_name()).distinct().count() > 2 * own
