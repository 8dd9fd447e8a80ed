"""The stored tables and their constraints: rows that break one never get in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerlytics.functions.rules import DIFFICULTIES, ENGAGEMENT_LEVELS
from playerlytics.operators.players import PLAYER_COLUMNS
from playerlytics.session import dataset_root
from playerlytics.sources import schemas
from playerlytics.sources.sinks import read_current, replace_table
from playerlytics.sources.tables import read_table

#: Columns that must have a value, allowed values and the longest texts, by table.
REQUIRED = {"players": PLAYER_COLUMNS[1:], "predictions": ["churn_probability", "risk_level"]}
ALLOWED = {"players": {"game_difficulty": DIFFICULTIES, "engagement_level": ENGAGEMENT_LEVELS}}
RANGES = {"players": {"age": (10, 100)}}
LENGTHS = {
    "players": {"gender": 10, "location": 50, "game_genre": 30},
    "predictions": {"risk_level": 10, "segment": 20, "model_version": 50},
    "model_registry": {"model_name": 100, "model_type": 50},
}
KEYS = {"players": "player_id", "predictions": "prediction_id", "model_registry": "model_id"}


def broken_columns(table: str) -> Column:
    """The sorted names of the columns in which a row breaks a constraint of ``table``."""
    schema, broken = schemas.TABLES[table], {}

    def add(name: str, test: Column) -> None:
        broken[name] = broken.get(name, F.lit(False)) | F.coalesce(test, F.lit(False))

    for c in REQUIRED.get(table, []):
        add(c, F.col(c).isNull() | (F.isnan(c) if schema[c].dataType.typeName() == "double" else F.lit(False)))
    for c, values in ALLOWED.get(table, {}).items():
        add(c, ~F.col(c).isin(list(values)))
    for c, (low, high) in RANGES.get(table, {}).items():
        add(c, ~F.col(c).between(low, high))
    for c, most in LENGTHS[table].items():
        add(c, F.char_length(c) > most)
    return F.array_compact(F.array(*[F.when(test, F.lit(c)) for c, test in sorted(broken.items())]))


def load_table(rows: DataFrame, table: str, root: str, strict: bool = False, players: DataFrame | None = None) -> DataFrame:
    """Stores the rows that keep all constraints as the table's new version; returns the others with ``failed``.

    Of valid players with one key only the latest is stored, and predictions must name one of ``players``. In strict mode a single bad row
    raises ValueError, and the table stays as it was.
    """
    checked = rows.withColumn("failed", broken_columns(table))
    if table == "players":
        newest = F.row_number().over(Window.partitionBy("player_id", F.size("failed") == 0).orderBy(F.desc("updated_at")))
        checked = checked.withColumn("nth", newest).withColumn("failed", F.when((F.size("failed") == 0) & (F.col("nth") > 1), F.array(F.lit("player_id"))).otherwise(F.col("failed"))).drop("nth")
    if players is not None:
        known = players.select("player_id", F.lit(True).alias("known"))
        orphan = F.when(F.col("known").isNull(), F.array(F.lit("player_id"))).otherwise(F.array().cast("array<string>"))
        checked = checked.join(known, "player_id", "left").withColumn("failed", F.array_sort(F.concat("failed", orphan))).drop("known")
    checked = replace_table(checked, f"{root}/{table}_checked")  # one decision for each row, for both tables
    refused = checked.filter(F.size("failed") > 0)
    if strict and not refused.isEmpty():
        raise ValueError(f"{table}: {refused.count()} rows break its constraints, such as {refused.first()['failed']}")
    replace_table(checked.filter(F.size("failed") == 0).select(*rows.columns), f"{root}/{table}")
    return refused.select(F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("row_key"), "failed")


def create_tables(spark: SparkSession, sf_dir: str, strict: bool = False) -> DataFrame:
    """Creates the players, predictions and model registry tables where absent and loads the stored rows.

    Writes refused rows with their reasons to a quarantine table, and returns them.
    """
    root = f"{dataset_root(spark, sf_dir)}/constrained"
    for table in KEYS:
        if read_current(spark, f"{root}/{table}") is None:
            replace_table(spark.createDataFrame([], schemas.TABLES[table]), f"{root}/{table}")
    refused = load_table(read_table(spark, sf_dir, "players"), "players", root, strict)
    players = read_current(spark, f"{root}/players")
    refused = refused.union(load_table(read_table(spark, sf_dir, "predictions"), "predictions", root, strict, players))
    refused = refused.union(load_table(read_table(spark, sf_dir, "model_registry"), "model_registry", root, strict))
    return replace_table(refused, f"{root}/quarantine")
