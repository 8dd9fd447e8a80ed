"""Fitted transforms: category codes, target encoding, Tukey clipping, standard scaling,
splits and the training-time feature store.

Fitting produces a small statistics table (one row, or one row per category) that is
joined back to the rows; its size is bounded by the number of features and categories,
never by the number of players.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from playerlytics.functions import features as feat
from playerlytics.operators.ordered import exact_quantiles, running_totals


# ---------------------------------------------------------------- category codes
def fit_vocabulary(df: DataFrame, cols: list[str] = feat.CATEGORICAL) -> DataFrame:
    """(feature, value, code): code = 0-based position of the value among the column's
    distinct non-null values in ascending code-point order."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols])).alias("kv"))
    distinct = long.select("kv.feature", "kv.value").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy("value")  # at most a few hundred rows per feature
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def vocabulary_maps(vocab: DataFrame, cols: list[str] = feat.CATEGORICAL) -> DataFrame:
    """One row holding a value->code map per column, for a single broadcast lookup."""
    maps = [
        F.map_from_entries(F.collect_list(F.when(F.col("feature") == c, F.struct("value", "code")))).alias(f"_vocab_{c}")
        for c in cols
    ]
    return vocab.agg(*maps)


def apply_vocabulary(df: DataFrame, vocab: DataFrame, cols: list[str] = feat.CATEGORICAL, unseen: int | None = -1, suffix="_code") -> DataFrame:
    maps = vocabulary_maps(vocab, cols)
    joined = df.crossJoin(F.broadcast(maps))
    out = joined.withColumns(
        {f"{c}{suffix}": F.coalesce(F.col(f"_vocab_{c}")[F.col(c)], F.lit(unseen).cast("int")) for c in cols}
    )
    return out.drop(*[f"_vocab_{c}" for c in cols])


def label_encode(df: DataFrame, cols: list[str] = feat.CATEGORICAL) -> DataFrame:
    return apply_vocabulary(df, fit_vocabulary(df, cols), cols).select(
        "player_id", *[F.col(f"{c}_code") for c in cols]
    )


# ---------------------------------------------------------------- target encoding
def target_encode(df: DataFrame, cols: list[str] = feat.CATEGORICAL, label: str = "is_churned", smoothing: float = 10.0) -> DataFrame:
    """(n * category mean + m * global mean) / (n + m); NULL or unseen values get the global mean."""
    g = df.agg(F.avg(label).alias("_g"))
    long = df.select(label, F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols])).alias("kv"))
    stats = long.filter(F.col("kv.value").isNotNull()).groupBy("kv.feature", "kv.value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(label).alias("m")
    )
    enc = stats.crossJoin(F.broadcast(g)).withColumn(
        "enc", (F.col("n") * F.col("m") + smoothing * F.col("_g")) / (F.col("n") + smoothing)
    )
    maps = enc.agg(
        *[F.map_from_entries(F.collect_list(F.when(F.col("feature") == c, F.struct("value", "enc")))).alias(f"_te_{c}") for c in cols]
    ).crossJoin(g)
    out = df.crossJoin(F.broadcast(maps))
    return out.select("player_id", *[F.coalesce(F.col(f"_te_{c}")[F.col(c)], F.col("_g")).alias(f"{c}_te") for c in cols])


# ---------------------------------------------------------------- clipping and scaling
def fit_fences(df: DataFrame, cols: list[str], factor: float = 1.5) -> DataFrame:
    """One row per feature: q1, q3 (exact) and the fences q1 - f*IQR, q3 + f*IQR."""
    qs = exact_quantiles(df, cols, [0.25, 0.75], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return qs.withColumns({"lower": F.col("q1") - factor * iqr, "upper": F.col("q3") + factor * iqr})


def _wide(stats: DataFrame, cols: list[str], fields: list[str]) -> DataFrame:
    """Turns a per-feature statistics table into one row of ``<feature>__<field>`` columns."""
    return stats.agg(
        *[F.max(F.when(F.col("feature") == c, F.col(f))).alias(f"{c}__{f}") for c in cols for f in fields]
    )


def clip(df: DataFrame, fences: DataFrame, cols: list[str]) -> DataFrame:
    row = _wide(fences, cols, ["lower", "upper"])
    joined = df.crossJoin(F.broadcast(row))
    clipped = {
        c: F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(
            F.least(F.greatest(F.col(c).cast("double"), F.col(f"{c}__lower")), F.col(f"{c}__upper"))
        )
        for c in cols
    }
    return joined.withColumns(clipped).drop(*row.columns)


def iqr_clip(df: DataFrame, cols: list[str], factor: float = 1.5) -> DataFrame:
    return clip(df, fit_fences(df, cols, factor), cols).select("player_id", *cols)


def fit_scaler(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per feature: mean and population std over non-null values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__mean`, `{c}__std`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) AS (feature, mean, std)")


def scale(df: DataFrame, scaler: DataFrame, cols: list[str]) -> DataFrame:
    row = _wide(scaler, cols, ["mean", "std"])
    joined = df.crossJoin(F.broadcast(row))
    z = {
        c: F.when(F.col(c).isNull(), F.lit(None).cast("double"))
        .when(F.coalesce(F.col(f"{c}__std"), F.lit(0.0)) > 0, (F.col(c).cast("double") - F.col(f"{c}__mean")) / F.col(f"{c}__std"))
        .otherwise(F.lit(0.0))
        for c in cols
    }
    return joined.withColumns(z).drop(*row.columns)


def standard_scale(df: DataFrame, cols: list[str] = feat.SEGMENT_FEATURES) -> DataFrame:
    """z-scores with the population std; NULL counts as 0 for fitting and output."""
    filled = df.fillna(0, subset=cols).withColumns({c: F.col(c).cast("double") for c in cols})
    return scale(filled, fit_scaler(filled, cols), cols).select("player_id", *cols)


def preprocess_fit(df: DataFrame, numeric: list[str] = feat.NUMERIC_FEATURES, categorical: list[str] = feat.CATEGORICAL) -> DataFrame:
    """Clip (f = 1.5) then scale on the clipped values; categoricals pass through, the rest is dropped."""
    clipped = clip(df, fit_fences(df, numeric, 1.5), numeric)
    scaled = scale(clipped, fit_scaler(clipped, numeric), numeric)
    return scaled.select("player_id", *numeric, *categorical)


# ---------------------------------------------------------------- splits
def _seeded_hash(seed: int, key: str | Column) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), key)


def stratified_split(df: DataFrame, label: str = "is_churned", seed: int = 42, test: float = 0.2, validation: float = 0.2, key: str = "player_id") -> DataFrame:
    """Assigns 'train', 'validation' or 'test' per row, stratified by label.

    Within each class, rows are ranked by a seeded hash of the key (ties by key) through
    distributed running counts; the first round(test * n) go to test, the next
    round(validation * n) to validation. Membership depends only on the seed and the key.
    """
    keyed = df.select(key, label, F.struct(_seeded_hash(seed, key).alias("h"), F.col(key).alias("k")).alias("_order"), F.lit(1).alias("_one"))
    ranked = running_totals(keyed, [label], "_order", ["_one"], hashed="_order.h")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    n_test = F.round(F.col("_n") * test)
    n_val = F.round(F.col("_n") * validation)
    split = F.when(F.col("cum__one") <= n_test, "test").when(F.col("cum__one") <= n_test + n_val, "validation").otherwise("train")
    return ranked.join(F.broadcast(sizes), label).select(key, split.alias("split"), label)


def baseline_split(df: DataFrame, share: float = 0.7, order: tuple[str, str] = ("updated_at", "player_id")) -> DataFrame:
    """The first floor(share * n) rows by (updated_at, player_id) are 'baseline', the rest 'current'."""
    keyed = df.select("player_id", F.struct(*[F.col(c) for c in order]).alias("_order"), F.lit(1).alias("_one"))
    ranked = running_totals(keyed, [], "_order", ["_one"])
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    period = F.when(F.col("cum__one") <= F.floor(F.col("_n") * share), "baseline").otherwise("current")
    return ranked.crossJoin(F.broadcast(n)).select("player_id", period.alias("period"))


# ---------------------------------------------------------------- feature store
def store_statistics(features: DataFrame, numeric: list[str] = feat.NUMERIC_FEATURES, categorical: list[str] = feat.CATEGORICAL) -> DataFrame:
    """The feature store as one long table: numeric statistics and category vocabularies."""
    total = features.agg(F.count(F.lit(1)).alias("n_rows"))
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.count_if(x.isNull()).alias(f"{c}__nulls"),
        ]
    wide = features.agg(*aggs)
    stack = ", ".join(
        f"'{c}', CAST(`{c}__mean` AS DOUBLE), CAST(`{c}__std` AS DOUBLE), CAST(`{c}__min` AS DOUBLE), CAST(`{c}__max` AS DOUBLE), `{c}__nulls`"
        for c in numeric
    )
    moments = wide.selectExpr(f"stack({len(numeric)}, {stack}) AS (feature, mean, std, min, max, nulls)")
    qs = exact_quantiles(features, numeric, [0.25, 0.75], names=["q1", "q3"]).drop("n")
    num_rows = (
        moments.join(qs, "feature", "left")
        .crossJoin(F.broadcast(total))
        .select(
            F.lit("numeric").alias("kind"),
            "feature",
            F.lit(None).cast("string").alias("value"),
            F.lit(None).cast("int").alias("code"),
            "n_rows",
            "mean",
            "std",
            "min",
            "max",
            "q1",
            "q3",
            F.try_divide(F.col("nulls").cast("double"), F.col("n_rows").cast("double")).alias("null_ratio"),
        )
    )
    vocab = fit_vocabulary(features, categorical)
    nulls = [F.lit(None).cast(t).alias(n) for n, t in [("n_rows", "long"), ("mean", "double"), ("std", "double"), ("min", "double"), ("max", "double"), ("q1", "double"), ("q3", "double"), ("null_ratio", "double")]]
    cat_rows = vocab.select(F.lit("category").alias("kind"), "feature", "value", "code", *nulls)
    return num_rows.unionByName(cat_rows)


def schema_fingerprint(df: DataFrame, cols: list[str]) -> str:
    """12 hex digits of the MD5 of the feature names and their Spark types."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    payload = json.dumps([[c, types.get(c)] for c in cols])
    return hashlib.md5(payload.encode()).hexdigest()[:12]


def serving_features(df: DataFrame, store: DataFrame, categorical: list[str] = feat.CATEGORICAL) -> DataFrame:
    """Engineered features from stored statistics: the stored mean session length and the stored
    vocabulary (unseen value -> -1). A row's output never depends on other rows."""
    from playerlytics.operators.players import player_features

    mean_row = store.filter((F.col("kind") == "numeric") & (F.col("feature") == "avg_session_duration_minutes")).select(
        F.col("mean").alias("_train_duration_mean")
    )
    with_mean = df.crossJoin(F.broadcast(mean_row))
    featured = player_features(with_mean, duration_mean=F.col("_train_duration_mean")).drop("_train_duration_mean")
    vocab = store.filter(F.col("kind") == "category").select("feature", "value", "code")
    return apply_vocabulary(featured, vocab, categorical)


def range_check(train: DataFrame, serve: DataFrame, cols: list[str] = feat.NUMERIC_FEATURES, factor: float = 3.0) -> DataFrame:
    fences = fit_fences(train, cols, factor).select("feature", "lower", "upper")
    vals = serve.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    counts = vals.join(F.broadcast(fences), "feature").groupBy("feature", "lower", "upper").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("out_of_range")
    )
    return counts.withColumn("warn", F.col("out_of_range") > 0).select("feature", "lower", "upper", "out_of_range", "warn")
