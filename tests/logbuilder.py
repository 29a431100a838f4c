"""Builds landed log and header rows from readable event descriptions.

All rows here are invented for the tests: addresses are small integers,
hashes are zero-padded counters and amounts are chosen to hit edge cases.
"""

from __future__ import annotations

from lpretain.operators.decode import EVENT_SIGNATURES
from lpretain.schemas import BLOCK_HEADERS, CHAIN_LOGS

T0 = 1704067200
DAY = 86400


def addr(n: int) -> str:
    return "0x" + format(n, "040x")


def word(n: int) -> str:
    return format(n % (1 << 256), "064x")


def topic(n: int) -> str:
    return "0x" + word(n)


class Landing:
    def __init__(self, chain: str = "celo", pool: int = 1):
        self.chain = chain
        self.pool = addr(pool)
        self.logs: list[tuple] = []
        self.headers: dict[tuple[str, int], int] = {}
        self._log_index = 0

    def _log(self, block: int, topic0: str, topics: list[str | None], data: str, chain=None, pool=None,
             time: int | None = None, header: bool = True, log_index: int | None = None):
        chain = chain or self.chain
        pool = pool or self.pool
        if log_index is None:
            self._log_index += 1
            log_index = self._log_index
        t = topics + [None] * (3 - len(topics))
        row = (str(block), "0x" + word(10**6 + log_index), str(log_index), str(log_index), pool,
               topic0, t[0], t[1], t[2], data, chain, pool)
        self.logs.append(row)
        if header:
            self.headers[(chain, block)] = time if time is not None else T0 + block * DAY
        return row

    def mint(self, block: int, owner: int, amount: int, lower: int = -60, upper: int = 60, sender: int = 7,
             amount0: int | None = None, amount1: int | None = None, **kw):
        a0 = 2 * amount if amount0 is None else amount0
        a1 = 3 * amount if amount1 is None else amount1
        data = "0x" + word(int(addr(sender), 16)) + word(amount) + word(a0) + word(a1)
        return self._log(block, EVENT_SIGNATURES["Mint"][0], [topic(int(addr(owner), 16)), topic(lower), topic(upper)], data, **kw)

    def burn(self, block: int, owner: int, amount: int, lower: int = -60, upper: int = 60, **kw):
        data = "0x" + word(amount) + word(2 * amount) + word(3 * amount)
        return self._log(block, EVENT_SIGNATURES["Burn"][0], [topic(int(addr(owner), 16)), topic(lower), topic(upper)], data, **kw)

    def swap(self, block: int, amount0: int, amount1: int, price: int, liquidity: int, tick: int, **kw):
        data = "0x" + word(amount0) + word(amount1) + word(price) + word(liquidity) + word(tick)
        return self._log(block, EVENT_SIGNATURES["Swap"][0], [topic(int(addr(5), 16)), topic(int(addr(6), 16))], data, **kw)

    def initialize(self, block: int, price: int, tick: int, old_hash: bool = False, **kw):
        h = EVENT_SIGNATURES["Initialize"][1 if old_hash else 0]
        return self._log(block, h, [], "0x" + word(price) + word(tick), **kw)

    def raw(self, block: int, topic0: str, data: str, **kw):
        return self._log(block, topic0, [], data, **kw)

    def frames(self, spark):
        logs = spark.createDataFrame(self.logs, CHAIN_LOGS)
        headers = spark.createDataFrame(
            [(str(b), str(t), c) for (c, b), t in sorted(self.headers.items())], BLOCK_HEADERS
        )
        return logs, headers
