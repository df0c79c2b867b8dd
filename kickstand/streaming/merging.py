"""Small-file compaction for streams, which write one directory per batch and partition."""

import uuid
from collections import defaultdict
from dataclasses import replace

from kickstand.sources import files
from kickstand.sources.table import BATCH_ID_COLUMN, Table

MERGE_INTERVAL_CONF = "spark.kickstand.mergeEveryBatches"


class BatchCompactor:
    """Compacts a run's batches into one directory per partition, every 120 batches by default.

    The compacted rows are staged next to the table. Then, for each partition, the batch directories
    are moved out and the compacted directory is moved in under the last batch ID. If the job stops
    between these steps, the next run restores that partition's batch directories. Directories from
    earlier runs are neither compacted nor removed.
    """

    def __init__(self, table: Table):
        self._table = table
        self._spark = table.spark
        self._workplaces = f"{table.path}.merging"
        self._every = int(table.spark.conf.get(MERGE_INTERVAL_CONF, "120"))
        self._first_unmerged: int | None = None

    def before_batch(self, batch_id: int) -> None:
        """Recover any interrupted compaction on the first call, then compact when due.

        Call this before a batch reads the table. All earlier batches are committed by then.
        """
        if self._first_unmerged is None:
            self._put_back_interrupted()
            self._first_unmerged = batch_id
        if 0 < self._every <= batch_id - self._first_unmerged:
            self._merge(range(self._first_unmerged, batch_id))
            self._first_unmerged = batch_id

    def _merge(self, batch_ids: range) -> None:
        table = self._table
        joined_ids = ",".join(map(str, batch_ids))
        batch_dirs = self._batch_folders(table.path, f"{{{joined_ids}}}")
        if not batch_dirs:
            return
        staging_dir = f"{self._workplaces}/{uuid.uuid4().hex}"
        paths = [
            f"{table.path}/{name}" for names in batch_dirs.values() for name in names
        ]
        df = (
            self._spark.read.schema(table.schema)
            .option("basePath", table.path)
            .parquet(*paths)
        )
        compacted = replace(table, path=f"{staging_dir}/new")
        compacted.replace(df if table.partition_by else df.hint("rebalance"))
        for partition, names in batch_dirs.items():
            files.make_dirs(self._spark, f"{staging_dir}/old/{partition}")
            self._move(names, table.path, f"{staging_dir}/old")
            target_dir = f"{table.path}/{partition}/{BATCH_ID_COLUMN}={batch_ids[-1]}"
            files.rename(self._spark, f"{compacted.path}/{partition}", target_dir)
        fs, staging_path = files.resolve_filesystem(self._spark, staging_dir)
        fs.delete(staging_path, True)

    def _put_back_interrupted(self) -> None:
        for name in files.glob_names(self._spark, f"{self._workplaces}/*"):
            staging_dir = f"{self._workplaces}/{name}"
            for partition, names in self._batch_folders(
                f"{staging_dir}/old", "*"
            ).items():
                if files.exists(self._spark, f"{staging_dir}/new/{partition}"):
                    self._move(names, f"{staging_dir}/old", self._table.path)

    def _batch_folders(self, root: str, batch_id_glob: str) -> dict[str, list[str]]:
        """Return matching batch directories relative to `root`, grouped by partition directory."""
        levels = [f"{self._table.partition_by}=*"] if self._table.partition_by else []
        levels.append(f"{BATCH_ID_COLUMN}={batch_id_glob}")
        batch_dirs = defaultdict(list)
        for name in files.glob_names(
            self._spark, "/".join([root, *levels]), len(levels)
        ):
            batch_dirs[name.rpartition("/")[0]].append(name)
        return batch_dirs

    def _move(self, names: list[str], source: str, target: str) -> None:
        for name in names:
            files.rename(self._spark, f"{source}/{name}", f"{target}/{name}")
