"""Catalog views that expose the current version of a versioned table to SQL under a stable name."""

from pyspark.sql import Column, SparkSession

from orderlens.sources import files
from orderlens.sources.versioned import Version, VersionedTable


def qualify_view_name(name: str, database: str | None) -> str:
    """Return the view name, qualified with the database if one is given."""
    return f"{database}.{name}" if database else name


def define_view(
    spark: SparkSession, name: str, query: str, database: str | None = None
) -> None:
    """Create or replace a permanent view in ``database``, or a temporary view if no database is given."""
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {qualify_view_name(name, database)} AS {query}"
    )


class TableWithViews(VersionedTable):
    """A versioned table that refreshes the views created by ``expose`` on every commit.

    The databases containing these views are recorded in the table directory, so later writers refresh them too.
    A separate ``_source`` view stores the table location, so views since reassigned to another table are skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition: Column | None, view_name: str
    ):
        super().__init__(spark, folder, partition)
        self.view_name = view_name
        self._source_name, self._location = f"{view_name}_source", files.qualify_path(
            spark, self.folder
        )

    def expose(self, database: str | None = None) -> str:
        """Register the view in ``database`` (created if missing), or else as a temporary view. Return its name."""
        if database:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
            )
            if database not in self._databases():
                files.create_json(
                    self.spark,
                    f"{self.folder}/views/{database}.json",
                    {"view": self.view_name},
                )
        source_query = (
            f"VALUES (string(X'{self._location.encode().hex()}')) AS source (folder)"
        )
        define_view(self.spark, self._source_name, source_query, database)
        define_view(self.spark, self.view_name, self.as_sql(), database)
        return qualify_view_name(self.view_name, database)

    def repoint_views(self) -> None:
        """Refresh the views to the current version. Call directly only if a writer stopped right after a commit."""
        for database in (None, *self._databases()):
            source = qualify_view_name(self._source_name, database)
            if (
                self.spark.catalog.tableExists(source)
                and self.spark.table(source).first().folder == self._location
            ):
                define_view(self.spark, self.view_name, self.as_sql(), database)

    def _databases(self) -> list[str]:
        names = files.list_names(self.spark, f"{self.folder}/views")
        return [name.removesuffix(".json") for name in names if name.endswith(".json")]

    def _publish(self, version: Version) -> None:
        super()._publish(version)
        self.repoint_views()
