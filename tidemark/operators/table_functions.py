"""User code that sees a key's rows in order, callable from SQL as a table function."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import udtf


@udtf(returnType="username string, last_id bigint, urls array<string>")
class ForwardPaths:
    """The paths that a user's clicks walk until the user turns back.

    Takes a table with ``username``, ``click_id``, ``url`` and ``us`` (the click's time in microseconds), partitioned by
    user and ordered by time, and the pause in microseconds after which a new path starts. A click on a url of the path turns back to
    it; the path up to there is then a row, with the click that added its last url, if it had grown since the last turn.
    """

    def __init__(self):
        self.user, self.last_us = None, None
        self._start()

    def _start(self) -> None:
        self.path, self.places, self.last_id, self.grown = [], {}, None, False

    def _walked(self) -> Iterator[tuple]:
        if self.grown:
            yield self.user, self.last_id, list(self.path)
        self.grown = False

    def eval(self, click: Row, pause: int) -> Iterator[tuple]:
        if self.last_us is not None and click["us"] - self.last_us > pause:
            yield from self._walked()
            self._start()
        self.user, self.last_us = click["username"], click["us"]
        place = self.places.get(click["url"])
        if place is None:
            self.places[click["url"]] = len(self.path)
            self.path.append(click["url"])
            self.last_id, self.grown = click["click_id"], True
        elif place < len(self.path) - 1:
            yield from self._walked()
            for url in self.path[place + 1:]:
                del self.places[url]
            del self.path[place + 1:]

    def terminate(self) -> Iterator[tuple]:
        yield from self._walked()


def register(spark: SparkSession) -> None:
    """Makes the table functions of this module known to the session's SQL."""
    spark.udtf.register("forward_paths", ForwardPaths)
