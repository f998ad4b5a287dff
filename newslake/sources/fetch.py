"""Fetch registered feeds on executors.

The registry is hash-partitioned by host so that one task talks to each
publisher, and each task fetches its feeds concurrently (the work is waiting
on the network).  Every feed yields exactly one poll row: the body on
success, otherwise the last status and an error, so one bad feed never
stops the rest.  Bodies are landed before parsing, so a retried downstream
task never fetches again.
"""

from __future__ import annotations

import datetime as dt
import http.client
import socket
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.streaming.sources import POLL_SCHEMA

USER_AGENT = "newslake-feed-reader/1.0"

FETCH_SCHEMA = (
    "source string, url string, fetched_at timestamp, http_status int, attempts int, "
    "error string, content_type string, body binary"
)


def fetch_one(url: str, timeout: float, attempts: int, backoff: tuple[float, ...], opener=None) -> dict:
    """GET ``url`` up to ``attempts`` times, sleeping ``backoff[i]`` after failure ``i`` (not after the last)."""
    opener = opener or urllib.request.urlopen
    status, error, ctype, body = None, None, None, None
    for attempt in range(1, attempts + 1):
        try:
            request = urllib.request.Request(url.strip(), headers={"User-Agent": USER_AGENT})
            with opener(request, timeout=timeout) as resp:
                body = resp.read()
                status = getattr(resp, "status", None) or 200
                ctype = resp.headers.get("Content-Type") if getattr(resp, "headers", None) else None
                error = None
            break
        except urllib.error.HTTPError as err:
            status, error, body = err.code, "HTTP error", None
        except (socket.timeout, TimeoutError):
            status, error, body = None, "timeout", None
        except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as err:
            status, error, body = None, f"connection error: {err}", None
        if attempt < attempts:
            time.sleep(backoff[min(attempt - 1, len(backoff) - 1)])
    return {"http_status": status, "attempts": attempt, "error": error, "content_type": ctype, "body": body}


def fetch_feeds(
    feeds: DataFrame,
    timeout: float = 10.0,
    attempts: int = 3,
    backoff: tuple[float, ...] = (1.0, 2.0),
    threads: int = 32,
    tasks: int | None = None,
) -> DataFrame:
    """One poll row per registered feed (``source``, ``url``), fetched on executors.

    ``tasks`` fixes the number of fetching tasks (default: the cluster's
    parallelism); a fixed count keeps adaptive execution from merging the
    small registry into one task.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            def one(row):
                started = dt.datetime.now(dt.timezone.utc)
                return {"source": row.source, "url": row.url, "fetched_at": started,
                        **fetch_one(row.url, timeout, attempts, backoff)}

            with ThreadPoolExecutor(max_workers=threads) as pool:
                rows = list(pool.map(one, batch.itertuples(index=False)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])

    from newslake.session import ship_package

    ship_package(feeds.sparkSession)
    host = F.regexp_extract(F.trim("url"), r"^[a-zA-Z]+://([^/]+)", 1)
    spread = feeds.select("source", "url")
    spread = spread.repartition(tasks or feeds.sparkSession.sparkContext.defaultParallelism, host)
    polls = spread.mapInPandas(fetch, FETCH_SCHEMA)
    poll_id = F.xxhash64("source", "url", "fetched_at")
    return polls.select(poll_id.alias("poll_id"), "*").select(*[c.split()[0] for c in POLL_SCHEMA.split(", ")])
