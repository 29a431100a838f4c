"""Liquidity-provider retention analytics on Spark.

The package turns landed pool logs, block headers and incentive-campaign
payloads into typed event tables, an LP lifecycle mart, a campaign retention
mart, survival statistics and data-quality reports.  Every job is a
DataFrame plan; Python only runs inside Arrow-batched helpers where Spark has
no built-in equivalent (wide hex words and the complementary error function).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
