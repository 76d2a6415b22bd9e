"""Stage tables that a later run can trust.

Each stage writes its table into a fresh attempt folder under the stage
folder. Only after the write has committed is a small marker file
``_COMPLETE-<n>`` created (written under a temporary name and renamed, which
is atomic on HDFS-like file systems); it names the attempt folder. The
marker with the highest number names the stage's current table, so a table
can be replaced (an upsert, say) by committing a newer attempt. A stage
without a marker is incomplete, whatever files exist, so a partly written
table is never read. Tables are always read with their declared schema.

Nothing is ever deleted: an abandoned attempt stays where it is, and a new
attempt gets a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_COMPLETE-"

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("n_docs", T.LongType()),
    ]
)

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("chi2", T.DoubleType()),
        T.StructField("score_whole", T.DecimalType(38, 0)),
        T.StructField("score_frac", T.LongType()),
        T.StructField("score_frac2", T.DecimalType(38, 0)),
    ]
)

TOP_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("chi2", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return data


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    fs, final = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not publish {path}")


def _markers(spark: SparkSession, stage_dir: str) -> list[tuple[int, str]]:
    fs, p = _fs(spark, stage_dir)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(MARKER) and name[len(MARKER):].isdigit():
            found.append((int(name[len(MARKER):]), name))
    return sorted(found)


def completed_attempt(spark: SparkSession, stage_dir: str, made_for: str | None = None) -> str | None:
    """Folder of the stage's committed table, or None when the stage is incomplete.

    With ``made_for``, a table that was saved for other settings counts as incomplete.
    """
    markers = _markers(spark, stage_dir)
    if not markers:
        return None
    name = _read_text(spark, f"{stage_dir.rstrip('/')}/{markers[-1][1]}")
    if not name or not name.strip():
        return None
    attempt, _, settings = name.strip().partition("\n")
    if made_for is not None and settings != made_for:
        return None
    return f"{stage_dir.rstrip('/')}/{attempt}"


def attempts(spark: SparkSession, stage_dir: str) -> list[str]:
    """Folders of all tables written for the stage, unfinished and replaced ones included."""
    fs, p = _fs(spark, stage_dir)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(f"{stage_dir.rstrip('/')}/{name}" for name in names if name.startswith("attempt-"))


def new_attempt(stage_dir: str) -> tuple[str, str]:
    """(attempt name, attempt folder) for a fresh write."""
    name = f"attempt-{uuid.uuid4().hex}"
    return name, f"{stage_dir.rstrip('/')}/{name}"


def mark_complete(spark: SparkSession, stage_dir: str, attempt_name: str, made_for: str = "") -> None:
    """Publish the attempt as the stage's table (only after its write committed).

    ``made_for`` is one line that tells the settings and inputs the table was made for.
    """
    markers = _markers(spark, stage_dir)
    seq = markers[-1][0] + 1 if markers else 1
    _write_text_atomically(spark, f"{stage_dir.rstrip('/')}/{MARKER}{seq:08d}", f"{attempt_name}\n{made_for}")


def save_stage(df: DataFrame, stage_dir: str, made_for: str = "") -> str:
    """Write ``df`` as the stage's Parquet table and mark it complete; return its folder."""
    name, folder = new_attempt(stage_dir)
    df.write.mode("errorifexists").parquet(folder)
    mark_complete(df.sparkSession, stage_dir, name, made_for)
    return folder


def load_stage(spark: SparkSession, stage_dir: str, schema: T.StructType) -> DataFrame:
    """Read a completed stage table with its declared schema."""
    folder = completed_attempt(spark, stage_dir)
    if folder is None:
        raise FileNotFoundError(f"stage {stage_dir} is not complete")
    return spark.read.schema(schema).parquet(folder)


def replace_rows(spark: SparkSession, table_dir: str, changed: DataFrame, keys: list[str], schema: T.StructType) -> str:
    """Upsert by replacement: rows of ``changed`` replace rows with the same key.

    Keys compare null-safely (a null key part matches null). The merged table
    is written as a new attempt and published only after it is complete, so
    readers always see a whole version. Replacing (rather than adding) makes a
    replayed update harmless: applying the same new values twice gives the
    same table.
    """
    cols = [f.name for f in schema.fields]
    prev = completed_attempt(spark, table_dir)
    changed = changed.select(*cols)
    if prev is None:
        merged = changed
    else:
        old = spark.read.schema(schema).parquet(prev).alias("old")
        new = changed.alias("new")
        cond = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
        merged = old.join(new, cond, "left_anti").select(*cols).unionByName(changed)
    return save_stage(merged, table_dir)
