"""Reading and writing stored tables.

Tables are Parquet, one dataset per name under a data folder. Reads use the declared schema, so column pruning and filter
pushdown reach the scan. A column that a file lacks reads as NULL; jobs that load raw files call
:func:`require_columns` first.

Jobs that change data never write over their input: each run writes new table versions into a folder of its
own under the *work area*. The work area is the shared folder named by ``spark.checkpoint.dir`` (set on any
cluster), so the same folder also serves ``DataFrame.checkpoint`` to cut long lineages. Only a local session
without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.sources.schemas import DELIVERY_KEYS, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(data_dir, name))


def require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail unless every file at ``path`` has exactly the declared columns and types. Reads the files' footers only."""
    def plain(fields: StructType) -> dict[str, str]:
        return {f.name: f.dataType.simpleString().replace("timestamp_ntz", "timestamp") for f in fields}

    def wrong_columns(file: str) -> list[str]:
        stored = plain(spark.read.parquet(unquote(file)).schema)
        return sorted(n for n in stored.keys() | declared.keys() if stored.get(n) != declared.get(n))

    declared = plain(schema)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        for file, wrong in zip(files, pool.map(wrong_columns, files), strict=True):
            if wrong:
                raise ValueError(f"{file} does not match its declared columns: {', '.join(wrong)}")


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def distinct_deliveries(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated deliveries of a row: rows equal in the table's delivery key are copies, so keep one."""
    return df.dropDuplicates(DELIVERY_KEYS[name])


def read_clean(spark: SparkSession, data_dir: str, name: str, where: Column | None = None) -> DataFrame:
    """A table with repeated deliveries counted once.

    Repeated deliveries are identical rows, so a row filter gives the same result before or after removing them;
    ``where`` is applied first, where Parquet can use it to skip data and the de-duplication sees fewer rows.
    """
    df = read_table(spark, data_dir, name)
    if where is not None:
        df = df.filter(where)
    return distinct_deliveries(df, name)


def deal_lines(lines: DataFrame) -> DataFrame:
    """``lines`` dealt by order to as many tasks as ``spark.sql.shuffle.partitions`` says.

    A join deals them the same way, but then adaptive planning merges tasks by their size on disk. Lines pack so well that
    one merged task would hold gigabytes in memory.
    """
    return lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), "sales_order_id")


def lines_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``lines`` whose order is in ``orders``, repeated deliveries counted once.

    The lines are dealt by order, and their repeats are removed where they then lie: lines move once, and only
    those of the wanted orders are compared. Groupings by order that follow need no further move.
    """
    # A semi join would be moved before the dealing, and undo it.
    wanted = deal_lines(lines).join(orders.select("sales_order_id"), "sales_order_id").select(*lines.columns)
    return wanted.dropDuplicates(["sales_order_id", "sales_order_detail_id"])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output: ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh scratch folder, which is then registered as its
    checkpoint folder. A cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output and checkpoints")
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:
        # Some sessions refuse to change core settings at run time; the context's checkpoint folder is enough.
        pass
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder."""
    root = checkpoint_root(spark)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A folder no other run uses, for one job run's written tables."""
    base = out_dir.rstrip("/") if out_dir else f"{checkpoint_root(spark)}/ledgerlake/{job}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table version. The default refuses to overwrite anything."""
    df.write.mode(mode).parquet(path)


def stored_step(df: DataFrame, folder: str) -> DataFrame:
    """Write an intermediate result once and go on from the written rows.

    Unlike a checkpoint, which keeps the size that the planner guessed, the result has the size of its files. Loops
    need that: a guess grows with every join and would soon rule out any good plan.
    """
    path = f"{folder}/step-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset exists, asked through Hadoop so that any shared file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker or manifest) through Hadoop."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_marker` (file readers skip names starting with ``_``, so
    this goes through the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
