"""Seeded, partitioning-independent sampling: ranks, splits, folds and SMOTE.

Randomness comes from hashing (seed, purpose, row id) with xxhash64, so
the same rows get the same draws however the data is partitioned, and a
rerun after a lost executor reproduces them exactly.

An exact global rank by hash needs no single-partition window: rows are
bucketed by the top bits of their hash (buckets are ranges of the hash,
so bucket order is hash order), the few bucket counts become offsets, and
``row_number`` runs only inside a bucket, which holds about
``target_bucket_rows`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TARGET_BUCKET_ROWS = 1_000_000


def seeded_hash(seed: int, purpose: str, *cols: str | Column) -> Column:
    """A signed 64-bit hash of the seed, a purpose tag and the given columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_uniform(seed: int, purpose: str, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) from the top 53 bits of ``seeded_hash``."""
    return F.shiftrightunsigned(seeded_hash(seed, purpose, *cols), 11).cast("double") / float(1 << 53)


def hash_rank(df: DataFrame, id_col: str, seed: int = DEFAULT_SEED, purpose: str = "rank",
              strata: list[str] | None = None, out: str = "_rank",
              target_bucket_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Add a 0-based rank within each stratum, ordered by (seeded hash, id).

    ``id_col`` must be unique. Costs one count, one small per-bucket count
    and one shuffle by (stratum, bucket).
    """
    strata = list(strata or [])
    h = seeded_hash(seed, purpose, id_col)
    n = df.count()
    bits = max(0, math.ceil(math.log2(max(1, n / target_bucket_rows))))
    with_h = df.withColumn("_h", h).withColumn(
        "_bucket", F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long"))
    # (stratum, bucket) counts: at most strata x 2^bits rows.
    counts = with_h.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], {}
    for r in sorted(counts, key=lambda r: (tuple((v is None, v) for v in (r[s] for s in strata)), r["_bucket"])):
        skey = tuple(r[s] for s in strata)
        start = running.get(skey, 0)
        offsets.append((*skey, r["_bucket"], start))
        running[skey] = start + r["_n"]
    schema = with_h.select(*strata, "_bucket").schema.add("_offset", "long")
    offset_df = df.sparkSession.createDataFrame(offsets, schema)
    keys = strata + ["_bucket"]
    joined = with_h.join(F.broadcast(offset_df), on=[with_h[k].eqNullSafe(offset_df[k]) for k in keys]).select(
        with_h["*"], offset_df["_offset"])
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("_h"), F.col(id_col))
    return joined.withColumn(out, F.col("_offset") + F.row_number().over(w) - 1).drop("_h", "_bucket", "_offset")


def train_test_split(df: DataFrame, id_col: str, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``is_test``: exactly ceil(n * fraction) rows, chosen by seeded hash."""
    n = df.count()
    k = math.ceil(n * fraction)
    ranked = hash_rank(df, id_col, seed, "split")
    return ranked.withColumn("is_test", F.col("_rank") < k).drop("_rank")


def assign_folds(df: DataFrame, id_col: str, label: str, folds: int = 10,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold``: stratified by ``label``, fold sizes within a class differ by at most one."""
    ranked = hash_rank(df, id_col, seed, "fold", strata=[label])
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank")


def class_sizes(rows: DataFrame, k: int = 5) -> dict[int, int]:
    """Rows per class 0 and 1; an error if they differ and the smaller class has no ``k`` neighbours to offer."""
    counts = {0: 0, 1: 0} | {r["label"]: r["n"] for r in
                             rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(set(counts.values())) > 1 and min(counts.values()) < k + 1:
        raise ValueError(f"SMOTE needs at least {k + 1} minority rows, found {min(counts.values())}")
    return counts


def smote(rows: DataFrame, neighbours: DataFrame, id_col: str = "row_id", k: int = 5,
          seed: int = DEFAULT_SEED) -> DataFrame:
    """Balance classes by adding interpolated minority rows (Chawla et al., 2002).

    ``rows``: id, ``features`` array, ``label``. ``neighbours``: for each
    minority row id (``base``), its ``k`` nearest other minority rows as
    (base, nb_rank 1..k, nb_features). Synthetic row j (0-based) uses base
    row number j mod n_minority in hash order, neighbour number
    hash(j) mod k + 1 and one seeded u in [0, 1] for all features:
    x + u (z - x). Returns id, features, label, synthetic; originals kept.
    """
    counts = class_sizes(rows, k)
    if len(set(counts.values())) == 1:
        return rows.withColumn("synthetic", F.lit(False))
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    n_min, n_maj = counts[minority], counts[majority]
    extra = n_maj - n_min
    max_id = rows.agg(F.max(id_col)).first()[0]
    base = hash_rank(rows.where(F.col("label") == minority), id_col, seed, "smote-base")
    # Base row r makes the synthetic rows j = r, r + n_min, r + 2 n_min, ... below ``extra``.
    per_base = F.when(F.col("_rank") < extra,
                      F.floor((F.lit(extra) - 1 - F.col("_rank")) / n_min) + 1).otherwise(0)
    made = (base.withColumn("_copies", per_base.cast("int")).where(F.col("_copies") > 0)
            .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
            .withColumn("_j", F.col("_rank") + F.col("_i") * n_min)
            .withColumn("_pick", (F.pmod(seeded_hash(seed, "smote-neighbour", "_j"), F.lit(k)) + 1).cast("int"))
            .withColumn("_u", seeded_uniform(seed, "smote-gap", "_j")))
    nb = neighbours.select(F.col("base").alias("_base"), F.col("nb_rank").alias("_pick_nb"), "nb_features")
    joined = made.join(nb, (F.col(id_col) == F.col("_base")) & (F.col("_pick") == F.col("_pick_nb")))
    synth = joined.select(
        (F.lit(max_id + 1) + F.col("_j")).cast("long").alias(id_col),
        F.zip_with("features", "nb_features", lambda x, z: x + F.col("_u") * (z - x)).alias("features"),
        F.lit(minority).cast("int").alias("label"),
        F.lit(True).alias("synthetic"))
    return rows.select(id_col, "features", F.col("label").cast("int"), F.lit(False).alias("synthetic")) \
        .unionByName(synth)
