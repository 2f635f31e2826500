"""Output folders for resumable jobs."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from songlab.sources import storage
from songlab.sources.tables import (
    has_success_marker,
    create_local_df,
    read_table,
    write_table,
)

_SETTINGS_FILE = "settings.parquet"
_DONE = "_DONE"

_log = logging.getLogger(__name__)


class ResumableFolder:
    """An output folder that records a job's settings and completed stages.

    Output written with different settings raises an error to prevent accidental reuse.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings: object):
        self.spark = spark
        self.folder = folder.rstrip("/")
        settings_json = json.dumps(settings, sort_keys=True)
        path = f"{self.folder}/{_SETTINGS_FILE}"
        if has_success_marker(spark, path):
            (saved_json,) = read_table(spark, path, "settings string").first()
            if saved_json != settings_json:
                raise FileExistsError(
                    f"{folder} holds work done with other settings: {saved_json}"
                )
        elif set(storage.list_names(spark, folder)) - {
            _SETTINGS_FILE,
            storage.REPLACED_FOLDER,
        }:
            raise FileExistsError(f"{folder} already holds the output of another job")
        else:
            write_table(
                create_local_df(spark, [[settings_json]], "settings string"),
                path,
                replace=True,
            )

    def stage(self, name: str, run_stage: Callable[[str], object]) -> str:
        """Call ``run_stage`` with the stage's folder unless already complete; return the folder.

        The completion marker is written only after ``run_stage`` returns. Partial output from an
        interrupted attempt is archived.
        """
        folder = f"{self.folder}/{name}"
        if storage.exists(self.spark, f"{folder}/{_DONE}"):
            _log.info("reusing the finished stage %s", folder)
        else:
            storage.archive_path(self.spark, folder)
            run_stage(folder)
            storage.make_folder(self.spark, f"{folder}/{_DONE}")
        return folder
