"""Export published tables as plain files for tools that do not support table versioning."""

from tilth.sources.files import HadoopFolder
from tilth.sources.table import Table


class Export:
    """Exports a table to a new directory in a Spark format. Parquet and ORC preserve types and null vs. empty.

    The first write fails if the directory exists, because an export only deletes files that it wrote itself.
    """

    def __init__(self, target: str, file_format: str = "parquet", **options: str):
        self.target = target
        self.file_format = file_format
        self.options = {"header": "true", **options}
        self._own_files: set[str] = set()

    def write(self, table: Table, version: int | None = None) -> None:
        """Write a table version (the current one by default), replacing this export's previous output."""
        df = table.read(version)
        target_dir = HadoopFolder(table.spark, self.target)
        existing_files = set(target_dir.files()) if self._own_files else set()
        df.write.save(
            self.target,
            self.file_format,
            "append" if self._own_files else "errorifexists",
            **self.options
        )
        stale_files, self._own_files = (
            self._own_files,
            set(target_dir.files()) - existing_files,
        )
        for name in stale_files:
            target_dir.remove_file(name)
