"""Historical flown rates and the rate encoder.

A rate over key columns K is, per distinct non-NULL combination of K, the
number of flown training rows, the number of rows and their ratio. The
encoder replaces each booking's categories with those rates.

All spec items are computed by ONE grouping-sets aggregate, so the
training table is scanned once and pre-aggregated map-side before the
shuffle (a hot agent or route is summed locally first). A rate table is
broadcast only when its measured row count is below ``max_broadcast_rows``.
Larger ones are joined to the rows' distinct key combinations, and the rows
are joined back once, so they are shuffled once however many large tables
there are; every shuffle join splits hot keys into a bounded broadcast part
and salts their rows in the rest (see ``RateEncoder``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxcast.sources import store

# The default feature spec: each item is one rate feature over those keys.
DEFAULT_SPEC: list[tuple[str, ...]] = [
    ("inc_agent_no",),
    ("FIRST_SEGMENTS_DTL",),
    ("MONTH",),
    ("PAX_BIN",),
    ("MONTH", "FIRST_SEGMENTS_DTL"),
    ("inc_agent_no", "MONTH"),
    ("inc_agent_no", "FIRST_SEGMENTS_DTL"),
    ("inc_agent_no", "FIRST_SEGMENTS_DTL", "MONTH"),
]

LABEL = "FLOWN_STATUS"
DEFAULT_MAX_BROADCAST_ROWS = 200_000
# A key with at least this many training rows is "hot" and joined by broadcast.
DEFAULT_HOT_KEY_ROWS = 1_000_000


def feature_spec(items: list, columns: list[str]) -> list[tuple[str, ...]]:
    """A caller's spec as key tuples: each item is one column or a list of them.

    An empty spec, a column that the bookings lack, a label, and two items
    over the same columns are errors.
    """
    spec = [(item,) if isinstance(item, str) else tuple(item) for item in items]
    if not spec or not all(spec):
        raise ValueError("the feature spec needs at least one item, and each item at least one column")
    for name in spec_key_columns(spec):
        if name in ("PNR_TYPE", LABEL):
            raise ValueError(f"{name} is the label and cannot be a feature")
        if name not in columns:
            raise ValueError(f"the feature spec names an unknown column: {name}")
    if len({frozenset(item) for item in spec}) < len(spec) or any(len(set(i)) < len(i) for i in spec):
        raise ValueError("the feature spec names the same columns twice")
    return spec


def rate_column(item: tuple[str, ...]) -> str:
    """Name of the rate feature for a spec item: keys joined by '_' + '_FLOWN_RATE'."""
    return "_".join(item) + "_FLOWN_RATE"


def rate_columns(spec: list[tuple[str, ...]] = DEFAULT_SPEC) -> list[str]:
    return [rate_column(item) for item in spec]


def spec_key_columns(spec: list[tuple[str, ...]] = DEFAULT_SPEC) -> list[str]:
    """Distinct key columns of a spec, in first-seen order."""
    seen: list[str] = []
    for item in spec:
        for c in item:
            if c not in seen:
                seen.append(c)
    return seen


def _all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _rate_aggregates(label: str) -> list[Column]:
    return [F.sum(F.col(label)).cast("bigint").alias("flown_count"),
            F.count(F.lit(1)).alias("total_count")]


def _with_percent(df: DataFrame) -> DataFrame:
    return df.withColumn("percent", F.col("flown_count").cast("double") / F.col("total_count"))


def flown_rate(rows: DataFrame, keys: list[str], label: str = LABEL) -> DataFrame:
    """Flown count, row count and fraction per non-NULL combination of ``keys``."""
    keys = list(keys)
    return _with_percent(rows.where(_all_present(keys)).groupBy(*keys).agg(*_rate_aggregates(label)))


def rate_tables(rows: DataFrame, spec: list[tuple[str, ...]] = DEFAULT_SPEC,
                label: str = LABEL) -> DataFrame:
    """All spec items' rates as one long table from a single aggregate.

    Columns: feature, one column per spec key (NULL where the key is not in
    the item), flown_count, total_count, percent. ``grouping_id`` tells a
    rolled-up column from a real NULL key, and groups with a real NULL key
    are dropped, since NULL keys form no group.
    """
    keys = spec_key_columns(spec)
    n = len(keys)
    sets = [[F.col(c) for c in item] for item in spec]

    def gid(item):
        return sum(1 << (n - 1 - i) for i, c in enumerate(keys) if c not in item)

    agg = rows.select(*keys, label).groupingSets(sets, *keys).agg(
        *_rate_aggregates(label), F.grouping_id().alias("_gid"))
    feature = None
    keep = None
    for item in spec:
        hit = F.col("_gid") == F.lit(gid(item))
        feature = (F.when(hit, F.lit(rate_column(item))) if feature is None
                   else feature.when(hit, F.lit(rate_column(item))))
        cond = hit & _all_present(item)
        keep = cond if keep is None else keep | cond
    return _with_percent(agg.where(keep).select(feature.alias("feature"), *keys,
                                                "flown_count", "total_count"))


def rate_tables_by_run(rows: DataFrame, spec: list[tuple[str, ...]], part: str, runs: list[Column],
                       label: str = LABEL) -> DataFrame:
    """Like ``rate_tables``, with an array in ``percent``: one rate per validation run.

    A run learns from the rows whose ``part``, such as a fold or a period, meets its condition. One
    aggregate counts per key and part, and each run adds up the parts that it may see. Where these
    hold no row of a key, its rate is NULL.
    """
    counts = rate_tables(rows, [(*item, part) for item in spec], label)
    feature = F.regexp_replace("feature", f"_{part}_FLOWN_RATE$", "_FLOWN_RATE").alias("feature")
    seen = lambda run, column: F.sum(F.when(run, F.col(column)))
    return counts.groupBy(feature, *spec_key_columns(spec)).agg(
        F.sum("total_count").alias("total_count"),
        F.array(*[seen(run, "flown_count").cast("double") / seen(run, "total_count") for run in runs]).alias("percent"))


def group_totals(rows: DataFrame, keys: list[str], label: str = LABEL) -> DataFrame:
    """Each row with its group's flown count and size; NULL when a key is NULL.

    Written as aggregate-then-join rather than a window: the aggregate is
    combined map-side and the join's hot keys can be split, whereas a
    window puts a whole hot group in one task.
    """
    totals = flown_rate(rows, keys, label).drop("percent")
    renamed = totals.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)],
                            "flown_count", "total_count")
    cond = [F.col(c) == F.col(f"_key{i}") for i, c in enumerate(keys)]
    return rows.join(renamed, on=cond, how="left").drop(*[f"_key{i}" for i in range(len(keys))])


@dataclass
class RateEncoder:
    """Fitted rates of a spec, applied to training or scoring rows.

    Small rate tables are broadcast. A rate table above
    ``max_broadcast_rows`` is split by its own row counts: keys holding at
    least ``hot_key_rows`` training rows are broadcast (there are at most
    total rows / ``hot_key_rows`` of them, a size bound that holds however
    the data grows) and the rest are joined with a shuffle, where every key
    holds fewer than ``hot_key_rows`` rows. Rows whose key is hot or NULL
    get a spreading salt in that shuffle, so they never pile into one task.
    """

    rates: DataFrame
    spec: list[tuple[str, ...]]
    sizes: dict[str, int]
    rows: dict[str, int]
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS

    @classmethod
    def fit(cls, training_rows: DataFrame, spec: list[tuple[str, ...]] = DEFAULT_SPEC,
            label: str = LABEL, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
            checkpoint: bool = True, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> "RateEncoder":
        rates = rate_tables(training_rows, spec, label)
        if checkpoint:
            # The rate table is small next to the bookings and reused by every
            # join: cut its lineage once in the shared checkpoint folder.
            rates = rates.checkpoint(eager=True)
        return cls.from_table(rates, spec, max_broadcast_rows, hot_key_rows)

    @classmethod
    def from_table(cls, rates: DataFrame, spec: list[tuple[str, ...]] = DEFAULT_SPEC,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> "RateEncoder":
        # One row per feature: a bounded aggregate.
        stats = rates.groupBy("feature").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("total_count").alias("rows")).collect()
        return cls(rates=rates, spec=spec, sizes={r["feature"]: r["n"] for r in stats},
                   rows={r["feature"]: r["rows"] for r in stats},
                   max_broadcast_rows=max_broadcast_rows, hot_key_rows=hot_key_rows)

    def _item(self, item: tuple[str, ...], rate_name: str, where=None) -> DataFrame:
        table = self.rates.where(F.col("feature") == rate_column(item))
        if where is not None:
            table = table.where(where)
        return table.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(item)],
                            F.col("percent").alias(rate_name))

    def item_table(self, item: tuple[str, ...]) -> DataFrame:
        """One item's rates with keys renamed ``_key0``, ``_key1``, ..."""
        return self._item(item, rate_column(item))

    def _join_small(self, rows: DataFrame, item: tuple[str, ...]) -> DataFrame:
        table = F.broadcast(self.item_table(item))
        cond = [F.col(c) == F.col(f"_key{i}") for i, c in enumerate(item)]
        return rows.join(table, on=cond, how="left").drop(*[f"_key{i}" for i in range(len(item))])

    def _join_large(self, rows: DataFrame, item: tuple[str, ...]) -> DataFrame:
        name = rate_column(item)
        keys = [f"_key{i}" for i in range(len(item))]
        cond = [F.col(c) == F.col(k) for c, k in zip(item, keys)]
        hot = F.broadcast(self._item(item, "_hot_rate", F.col("total_count") >= self.hot_key_rows))
        out = rows.join(hot, on=cond, how="left").drop(*keys)
        spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        off_shuffle = F.col("_hot_rate").isNotNull() | reduce(lambda a, b: a | b, [F.col(c).isNull() for c in item])
        out = out.withColumn("_salt", F.when(off_shuffle, F.pmod(F.xxhash64(*rows.columns), F.lit(spread)) + 1)
                             .otherwise(F.lit(0)))
        cold = self._item(item, "_cold_rate", F.col("total_count") < self.hot_key_rows).withColumn(
            "_cold_salt", F.lit(0))
        out = out.join(cold, on=cond + [F.col("_salt") == F.col("_cold_salt")], how="left")
        return out.withColumn(name, F.coalesce("_hot_rate", "_cold_rate")).drop(
            *keys, "_salt", "_cold_salt", "_hot_rate", "_cold_rate")

    def _join_through_key_combinations(self, rows: DataFrame, items: list[tuple[str, ...]]) -> DataFrame:
        """Attach several large items' rates with one shuffle of the rows.

        The rows are reduced to their distinct combinations of the items'
        key columns, with a row count per combination (combined map-side).
        Each item's rates are joined to that narrow table, and the rows are
        joined back to it once, NULL-safely, so the wide rows cross one
        shuffle instead of one per item. Combinations holding at least
        ``hot_key_rows`` rows (at most rows / ``hot_key_rows`` of them) are
        broadcast; the rest are shuffle-joined, and the rows of hot
        combinations carry a spreading salt there so none piles into one task.
        """
        keys = spec_key_columns(items)
        names = [rate_column(item) for item in items]
        combos = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        for item in items:
            combos = self._join_large(combos, item)
        side = [f"_combo{i}" for i in range(len(keys))]
        cond = [F.col(c).eqNullSafe(F.col(s)) for c, s in zip(keys, side)]

        def part(where: Column, prefix: str) -> DataFrame:
            return combos.where(where).select(*[F.col(c).alias(s) for c, s in zip(keys, side)],
                                              *[F.col(n).alias(prefix + n) for n in names])

        hot = part(F.col("_rows") >= self.hot_key_rows, "_hot_").withColumn("_is_hot", F.lit(True))
        out = rows.join(F.broadcast(hot), on=cond, how="left").drop(*side)
        spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.withColumn("_salt", F.when(F.col("_is_hot"), F.pmod(F.xxhash64(*rows.columns), F.lit(spread)) + 1)
                             .otherwise(F.lit(0)))
        cold = part(F.col("_rows") < self.hot_key_rows, "_cold_").withColumn("_cold_salt", F.lit(0))
        out = out.join(cold, on=cond + [F.col("_salt") == F.col("_cold_salt")], how="left")
        return out.select(*rows.columns,
                          *[F.coalesce(F.col("_hot_" + n), F.col("_cold_" + n)).alias(n) for n in names])

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add one rate column per spec item; unseen or NULL keys give NULL.

        Small items are broadcast joins. One large item is joined directly;
        several large items go through the rows' distinct key combinations,
        so the rows are shuffled once however many large items there are. A
        stream has no such combinations to count, and joins them one by one.
        """
        large = [item for item in self.spec if self.sizes.get(rate_column(item), 0) > self.max_broadcast_rows]
        out = rows
        for item in self.spec:
            if item not in large:
                out = self._join_small(out, item)
        if len(large) == 1 or rows.isStreaming:
            for item in large:
                out = self._join_large(out, item)
        elif large:
            out = self._join_through_key_combinations(out, large)
        return out.select(*rows.columns, *rate_columns(self.spec))

    def save(self, path: str) -> None:
        self.rates.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark, path: str, spec: list[tuple[str, ...]] = DEFAULT_SPEC,
             max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
             hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> "RateEncoder":
        return cls.from_table(spark.read.parquet(path), spec, max_broadcast_rows, hot_key_rows)


class RateCountStore:
    """Stored rate counts, updated batch by batch without rereading old rows.

    Each batch's counts are stored under its id, so adding a batch again, or
    rerunning one that failed halfway, leaves the store unchanged. The
    current rates are the sums per key over all batches.
    """

    def __init__(self, spark, path: str, spec: list[tuple[str, ...]] = DEFAULT_SPEC):
        self.spark = spark
        self.path = path
        self.spec = spec

    def add_batch(self, batch_id: str, training_rows: DataFrame, label: str = LABEL) -> None:
        store.put_batch(self.path, rate_tables(training_rows, self.spec, label).drop("percent"), batch_id)

    def current(self) -> DataFrame:
        return _with_percent(self.spark.read.parquet(self.path).groupBy("feature", *spec_key_columns(self.spec)).agg(
            F.sum("flown_count").cast("bigint").alias("flown_count"),
            F.sum("total_count").cast("bigint").alias("total_count")))
