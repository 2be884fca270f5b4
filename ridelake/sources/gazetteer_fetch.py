"""Read the paged municipality service as a Spark data source.

The service returns ``{"total": n, "municipios": [...]}`` for an offset and a
page size.  Planning asks for the first page to learn ``total`` and cuts
``[0, total)`` into offset ranges, one input partition each; every partition
then pages through its own range, advancing by the entries actually
received (so a short page leaves no gap) and stopping at its range end or
at an empty page.  Ranges never overlap, so no entry is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import GAZETTEER_PAGES

SERVICE_URL = "https://apis.datos.gob.ar/georef/api/municipios"


def http_pages(url: str = SERVICE_URL, pause: float = 0.15, timeout: float = 30.0):
    """A page transport over HTTP: (offset, limit) -> parsed JSON page."""

    def get(offset: int, limit: int) -> dict:
        import json
        import time
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode({"inicio": offset, "max": limit})
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            page = json.loads(resp.read().decode("utf-8"))
        time.sleep(pause)
        return page

    return get


def paged_source(transport, page_size: int = 5000, partitions: int = 4, name: str = "ridelake_paged_gazetteer"):
    """Build a DataSource class reading the service through ``transport``.

    The class is created per call so that the transport travels with it to
    the executors.
    """
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class OffsetRange(InputPartition):
        def __init__(self, start: int, end: int, total: int):
            super().__init__((start, end))
            self.start, self.end, self.total = start, end, total

    class Reader(DataSourceReader):
        def partitions(self):
            first = transport(0, page_size)
            total = int(first.get("total") or 0)
            if total <= 0:
                return [OffsetRange(0, 0, total)]
            n = max(1, min(partitions, -(-total // page_size)))
            step = -(-total // n)
            return [OffsetRange(i, min(total, i + step), total) for i in range(0, total, step)]

        def read(self, partition):
            import datetime as dt

            offset = partition.start
            while offset < partition.end:
                page = transport(offset, min(page_size, partition.end - offset))
                entries = page.get("municipios") or []
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                rows = [(e.get("id"), e.get("nombre"), (e.get("provincia") or {}).get("id", e.get("provincia_id")),
                         (e.get("provincia") or {}).get("nombre", e.get("provincia_nombre")),
                         (e.get("centroide") or {}).get("lat", e.get("centroide_lat")),
                         (e.get("centroide") or {}).get("lon", e.get("centroide_lon")))
                        for e in entries[: partition.end - offset]]
                yield (offset, int(page.get("total") or partition.total), len(rows), at, rows)
                if not rows:
                    break
                offset += len(rows)

    class PagedGazetteer(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return GAZETTEER_PAGES

        def reader(self, schema):
            return Reader()

    return PagedGazetteer


def read_gazetteer(spark: SparkSession, transport, page_size: int = 5000, partitions: int = 4) -> DataFrame:
    """Pages of the municipality service, one row per page read."""
    source = paged_source(transport, page_size, partitions)
    spark.dataSource.register(source)
    return spark.read.format(source.name()).load()
