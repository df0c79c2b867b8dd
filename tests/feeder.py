"""Helpers for loading stream input incrementally and simulating a crash before commit."""

import os
import re
from pathlib import Path

from kickstand.sources.dataset import Dataset
from tests import made_up

TABLES = made_up.generate_edge_case_tables()

# Cumulative fraction of each table loaded after each step. Weather first lags status, then leads.
LOAD_FRACTIONS = {
    "status_topic": (0.3, 0.6, 1),
    "status_archive": (0.3, 0.6, 1),
    "info_topic": (0, 0.5, 1),
    "weather_topic": (0.1, 0.9, 1),
}


class IncrementalTopicWriter:
    """Writes test data to file-backed topics incrementally."""

    def __init__(self, spark, data_dir):
        self.live = Dataset(spark, str(data_dir))
        self.output = str(data_dir / "output")
        self.files = 0

    def add(self, table, rows):
        self.files += 1
        path = Path(self.live.path(table), f"{self.files}.parquet")
        made_up.write_table(path, table, rows)
        # The file source orders files by modification time, so each needs a distinct one.
        os.utime(path, (made_up.START_EPOCH_SECONDS + self.files,) * 2)

    def stream(self, feed="status"):
        return getattr(self.live.topics, feed).stream(self.live.spark)

    def run_in_steps(self, start_job):
        """Run the job after each of three loads; the second run simulates a crash before commit."""
        for step in range(3):
            for table, fractions in LOAD_FRACTIONS.items():
                offsets = [
                    round(fraction * len(TABLES[table])) for fraction in (0, *fractions)
                ]
                self.add(table, TABLES[table][offsets[step] : offsets[step + 1]])
            result_df = start_job().wait()
            if step == 1:
                self.forget_last_commit()
        return result_df

    def forget_last_commit(self):
        for commits_dir in Path(self.output, "checkpoints").glob("*/commits"):
            last_batch_id = max(
                int(name) for name in os.listdir(commits_dir) if name.isdigit()
            )
            for name in os.listdir(commits_dir):
                if re.fullmatch(rf"\.?{last_batch_id}(\.crc)?", name):
                    (commits_dir / name).unlink()
