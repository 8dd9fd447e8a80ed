"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlytics.sources import schemas


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder as Parquet with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(sf_dir, name))


def read_stream(spark: SparkSession, sf_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream. If the table is a folder, every Parquet file that lands in it is new input."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only if it is given as a pattern; a pattern matches a folder too.
    return reader.parquet(f"{table_path(sf_dir, name)[:-1]}[t]")


#: Headers of player files as they are delivered, and what we call these columns.
PLAYER_HEADERS = {
    "PlayerID": "player_id",
    "Age": "age",
    "Gender": "gender",
    "Location": "location",
    "GameGenre": "game_genre",
    "GameDifficulty": "game_difficulty",
    "PlayTimeHours": "play_time_hours",
    "SessionsPerWeek": "sessions_per_week",
    "AvgSessionDurationMinutes": "avg_session_duration_minutes",
    "PlayerLevel": "player_level",
    "AchievementsUnlocked": "achievements_unlocked",
    "InGamePurchases": "in_game_purchases",
    "EngagementLevel": "engagement_level",
}


#: Stands for an unquoted empty field while a file is read: a private character, so that empty texts differ from it.
NO_FIELD = "\ue000"


def read_player_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads all CSV files in the folder ``path`` and returns their players under our own names and types.

    Each file has a header line with the names in ``PLAYER_HEADERS``, in an order of its own; other columns are
    dropped, and absent ones are null. Nothing is inferred or validated: an empty field is null, a quoted empty one is an empty text, and a value
    that is no number gives null in a column of numbers. Quoted text may hold quotes (doubled), commas and line breaks.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    headers = lines.filter("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    types = {f.name: f.dataType.simpleString() for f in schemas.PLAYERS.fields}
    found = spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in PLAYER_HEADERS.values()))
    # As many rows as there are orders of columns.
    for header, files in headers.groupBy("header").agg(F.collect_list("file_path")).collect():
        names = [x.strip().strip('"') for x in header.lstrip("\ufeff").split(",")]
        places = {name: f"_{k}" for k, name in enumerate(names)}
        raw = spark.read.csv(files, schema=", ".join(f"{c} string" for c in places.values()), header=True, multiLine=True, quote='"', escape='"', nullValue=NO_FIELD)
        values = [F.expr(f"try_cast({places.get(name, 'null')} as {types[c]})").alias(c) for name, c in PLAYER_HEADERS.items()]
        found = found.union(raw.select(*values))
    return found


def import_players(spark: SparkSession, path: str) -> DataFrame:
    """The players of all CSV files in a folder, with the churn label ``is_churned``."""
    return read_player_csv(spark, path).withColumn("is_churned", F.col("engagement_level").eqNullSafe("Low").cast("int"))
