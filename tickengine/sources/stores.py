"""Parquet stores with idempotent writes that are safe to retry after a crash.

Rows are written to a hidden staging folder and committed by renaming it to a numbered folder,
usually using the micro-batch ID. An existing folder is never overwritten, so a retry is a no-op.
Like Spark's streaming checkpoints, this requires a single writer at a time and atomic renames.
"""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickengine.sources.files import Folder

# The value Spark uses for null in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LOADED_MARKER = "_loaded"
# A revision containing this marker, followed by a number, supersedes all revisions up to that number.
_REPLACES_MARKER = ".replaces="

Revision = tuple[str, int]


def append_batch(
    frame: DataFrame, path: str, batch_id: int, split_by: Sequence[str] = ()
) -> None:
    """Append one micro-batch to ``path`` atomically and idempotently."""
    folder = Folder(frame.sparkSession, path)
    batch_dir = f"batch={batch_id}"
    # A replayed batch is still computed, because that is what commits its streaming state.
    with folder.staging_child() as staging_dir:
        frame.write.partitionBy(*split_by).parquet(f"{folder.path}/{staging_dir}")
        if not folder.exists(batch_dir):
            folder.rename(staging_dir, batch_dir)


def get_next_batch_id(spark: SparkSession, path: str) -> int:
    """Return the highest batch ID in ``path`` plus one, or 0 if there are no batches."""
    batch_ids = [
        int(name.partition("=")[2]) for name in Folder(spark, path).glob("batch=*")
    ]
    return max(batch_ids, default=-1) + 1


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches that ``append_batch`` wrote to ``path``, including the ``batch`` column."""
    Folder(spark, path).create()
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)


class PartitionedStore:
    """A versioned table, usually partitioned by day, laid out as ``trade_date=D/revision=N``.

    A write adds one revision to each partition it has rows for and leaves the others untouched.
    The revision either appends to its partition or supersedes earlier revisions. Spark's own
    partition overwrite deletes the old data before moving the new data in, so a crash in between
    would lose rows that exist nowhere else. Here a single rename commits the new revision, and
    old revisions are retained until they are explicitly removed.

    A partition is identified by its column values as strings, joined by slashes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: Sequence[str] = ("trade_date",),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._split_by = list(split_by)
        self._written: set[Revision] = set()

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions in ``df``. Each is a folder, so there are few enough to collect."""
        value_exprs = ", ".join(
            f"coalesce(string({name}), '{NULL_PARTITION}')" for name in self._split_by
        )
        partitions_df = (
            df.select(*self._split_by)
            .distinct()
            .selectExpr(f"concat_ws('/', {value_exprs})")
        )
        return [partition for (partition,) in partitions_df.collect()]

    def append(self, df: DataFrame, revision: int | None = None) -> None:
        """Append ``df`` as ``revision``, which defaults to each partition's next revision."""
        self._publish(df, revision, replaces=False)

    def write(
        self, df: DataFrame, revision: int | None = None, parts: Iterable[str] = ()
    ) -> list[str]:
        """Overwrite the partitions in ``df``, truncate any other ``parts``, and return them all."""
        return self._publish(df, revision, replaces=True, emptied=parts)

    def load_once(self, df: DataFrame) -> None:
        """Write ``df`` as the initial load, unless the store has already been loaded."""
        if not self._folder.exists(_LOADED_MARKER):
            self.append(df, revision=0)
            self._folder.create(_LOADED_MARKER)

    def read(
        self, parts: Iterable[object] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one ``before`` a revision, optionally only ``parts``."""
        return self._load(self._current(parts, before)).drop("revision")

    def read_log(
        self, parts: Iterable[object] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all revisions, including superseded ones, with the ``revision`` column."""
        return self._load(self._listed(parts, before))

    def parts(
        self, patterns: Iterable[object] | None = None, before: int | None = None
    ) -> list[str]:
        """List the partitions that have a revision, optionally filtered by glob ``patterns``."""
        return sorted({partition for partition, _ in self._listed(patterns, before)})

    def files(self, partition: str) -> list[str]:
        """List the data files in the active revisions of ``partition``."""
        active_dirs = {self._name(*revision) for revision in self._current([partition])}
        data_files = self._folder.glob(f"{self._name(partition, '*')}/*.parquet")
        return [name for name in data_files if name.rpartition("/")[0] in active_dirs]

    def compact(
        self, partition: str, target_file_bytes: int, sort_cols: Sequence[str]
    ) -> bool:
        """Compact ``partition`` into sorted files of about ``target_file_bytes`` each.

        Compaction is skipped unless it reduces the file count. The result gets a negative revision
        number, which no writer uses, and supersedes only the revisions that were read, so
        concurrent appends are preserved.
        """
        active_revisions = self._current([partition])
        num_input_files = len(self.files(partition))
        total_bytes = sum(
            Folder(self._spark, path).total_bytes()
            for path in self._paths(active_revisions)
        )
        num_output_files = total_bytes // target_file_bytes + 1
        if num_output_files >= num_input_files or all(
            number < 0 for _, number in active_revisions
        ):
            return False
        max_revision = max(number for _, number in active_revisions)
        df = self._load(active_revisions).drop("revision", *self._split_by)
        with self._folder.staging_child() as staging_dir:
            sorted_df = df.repartitionByRange(
                num_output_files, *sort_cols
            ).sortWithinPartitions(*sort_cols)
            sorted_df.write.parquet(f"{self._folder.path}/{staging_dir}")
            self._move_in(staging_dir, (partition, ~max_revision), max_revision)
        return True

    def superseded(self) -> list[str]:
        """List the folders that ``read`` no longer uses, for a retention policy to delete."""
        return self._paths(sorted(set(self._listed()) - set(self._current())))

    def remove_own_superseded(self) -> None:
        """Delete the revisions that this instance both wrote and superseded."""
        write_counts = Counter(partition for partition, _ in self._written)
        candidates = {
            revision for revision in self._written if write_counts[revision[0]] > 1
        }
        for revision in candidates - set(
            self._current({partition for partition, _ in candidates})
        ):
            self._folder.remove(self._name(*revision))
            self._written.remove(revision)

    def _publish(
        self,
        df: DataFrame,
        revision: int | None,
        replaces: bool,
        emptied: Iterable[str] = (),
    ) -> list[str]:
        df = df.selectExpr(*self._schema.names)
        affected_partitions = []
        with self._folder.staging_child() as staging_dir:
            df.write.partitionBy(*self._split_by).parquet(
                f"{self._folder.path}/{staging_dir}"
            )
            for partition in emptied:
                self._folder.create(f"{staging_dir}/{self._place(partition)}")
            for partition_dir in self._folder.glob(
                f"{staging_dir}/{self._place(self._every_part)}"
            ):
                partition = "/".join(_parse_partition_values(partition_dir)[1:])
                number = (
                    self._next_revision(partition) if revision is None else revision
                )
                self._move_in(
                    partition_dir, (partition, number), number - 1 if replaces else None
                )
                affected_partitions.append(partition)
        return affected_partitions

    def _move_in(
        self, staging_dir: str, revision: Revision, replaces_up_to: int | None
    ) -> None:
        if not self._folder.exists(self._name(*revision)):
            if replaces_up_to is not None:
                self._folder.create(f"{staging_dir}/{_REPLACES_MARKER}{replaces_up_to}")
            self._folder.rename(staging_dir, self._name(*revision))
            self._written.add(revision)

    @property
    def _every_part(self) -> str:
        return "/".join("*" * len(self._split_by))

    def _place(self, partition: object) -> str:
        values = str(partition).split("/")
        return "/".join(map("=".join, zip(self._split_by, values, strict=True)))

    def _name(self, partition: object, revision: int | str) -> str:
        return f"{self._place(partition)}/revision={revision}"

    def _next_revision(self, partition: str) -> int:
        return (
            max(
                (max(number, ~number) for _, number in self._listed([partition])),
                default=-1,
            )
            + 1
        )

    def _glob(
        self, parts: Iterable[object] | None, suffix: str = ""
    ) -> list[list[str]]:
        partitions = [self._every_part] if parts is None else parts
        patterns = [self._name(partition, f"*{suffix}") for partition in partitions]
        return [
            _parse_partition_values(name)
            for pattern in patterns
            for name in self._folder.glob(pattern)
        ]

    def _listed(
        self, parts: Iterable[object] | None = None, before: int | None = None
    ) -> list[Revision]:
        revisions = (
            ("/".join(values), int(number)) for *values, number in self._glob(parts)
        )
        return sorted(
            revision for revision in revisions if before is None or revision[1] < before
        )

    def _current(
        self, parts: Iterable[object] | None = None, before: int | None = None
    ) -> list[Revision]:
        """List the active revisions.

        For each partition, these are the overwrite with the highest ``.replaces`` marker and all
        revisions numbered above that marker.
        """
        parts = None if parts is None else list(parts)
        revisions = set(self._listed(parts, before))
        overwrites = {}
        for *values, number, replaces_up_to in self._glob(
            parts, f"/{_REPLACES_MARKER}*"
        ):
            partition, marker = "/".join(values), (int(replaces_up_to), int(number))
            if (partition, int(number)) in revisions:
                overwrites[partition] = max(overwrites.get(partition, marker), marker)
        return sorted(
            (partition, number)
            for partition, number in revisions
            if partition not in overwrites
            or number > overwrites[partition][0]
            or number == overwrites[partition][1]
        )

    def _paths(self, revisions: Iterable[Revision]) -> list[str]:
        return [
            f"{self._folder.path}/{self._name(partition, number)}"
            for partition, number in revisions
        ]

    def _load(self, revisions: Iterable[Revision]) -> DataFrame:
        schema = StructType(list(self._schema)).add("revision", "long")
        reader = self._spark.read.schema(schema)
        paths = self._paths(revisions)
        if not paths:
            # Spark optimizes away joins and unions with a DataFrame it knows to be empty.
            return reader.parquet().limit(0)
        df = reader.option("basePath", self._folder.path).parquet(*paths)
        return df.selectExpr(*schema.names)


def open_store(spark: SparkSession, path: str) -> PartitionedStore | None:
    """Open the store at ``path``, inferring its partitioning and schema; None if not a store."""
    folder, segments = Folder(spark, path), []
    while subdirs := folder.glob("/".join([*segments, "[a-z]*=*"])):
        segments = subdirs[0].split("/")
        *split_by, leaf_col = (segment.partition("=")[0] for segment in segments)
        if leaf_col == "revision":
            df = spark.read.parquet(path).drop("revision")
            return PartitionedStore(spark, path, df.schema, split_by)
    return None


def overwrite_day_partitions(
    df: DataFrame, path: str, days: Iterable[str] = ()
) -> DataFrame:
    """Overwrite the day partitions in ``df``, truncate any other ``days``, and read them back."""
    store = PartitionedStore(df.sparkSession, path, df.schema)
    return store.read(store.write(df, parts=days))


def _parse_partition_values(relative_path: str) -> list[str]:
    return [segment.partition("=")[2] for segment in relative_path.split("/")]
