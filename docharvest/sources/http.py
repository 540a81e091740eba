"""HTTP fetching of URL tables, distributed over executors.

URLs are deduplicated and dealt to a fixed number of tasks.  A host's URLs
go to ``slots_per_host`` neighbouring tasks, so at most that many talk to one
host, while a host with a large share of the URLs is still split; the hosts'
first tasks are spread by a hash.  ``mapInPandas`` fetches them, one transport per
partition.  Each response becomes a row; failures are
rows with ``status`` NULL and an ``error`` text, never exceptions.

A transport is any picklable callable ``(url, headers, timeout) ->
(status, content_bytes, charset)``; the default uses the standard library,
follows redirects and applies the timeout.  Tests inject an in-memory one.
Fetching is a side effect: write the result before using it twice, so a
retried stage does not request again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCHED_SCHEMA = "url string, status int, content binary, charset string, elapsed_ms int, error string"


SCHEMES = ("http", "https")
SECRET_HEADERS = ("authorization", "cookie", "proxy-authorization")
BATCH_BYTES = 8 << 20  # response bytes held before they are handed to Spark


def checked_url(url):
    """``url`` if it is an http or https address; anything else, such as a local file, is refused."""
    if urllib.parse.urlsplit(url).scheme.lower() not in SCHEMES:
        raise ValueError("only http and https addresses are fetched")
    return url


class SafeRedirects(urllib.request.HTTPRedirectHandler):
    """Follows redirects, but takes credentials no further than the host they were given for."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        new = super().redirect_request(req, fp, code, msg, headers, checked_url(newurl))
        old, target = urllib.parse.urlsplit(req.full_url), urllib.parse.urlsplit(newurl)
        if new is not None and (old.scheme, old.netloc.lower()) != (target.scheme, target.netloc.lower()):
            for name in [h for h in new.headers if h.lower() in SECRET_HEADERS]:
                new.remove_header(name)
        return new


def urllib_transport(url, headers, timeout):
    """GET with redirects followed; HTTP errors still return their status and body."""
    request = urllib.request.Request(checked_url(url), headers=headers or {})
    try:
        with urllib.request.build_opener(SafeRedirects).open(request, timeout=timeout) as response:
            return response.status, response.read(), response.headers.get_content_charset()
    except urllib.error.HTTPError as err:
        return err.code, err.read(), err.headers.get_content_charset() if err.headers else None


def _fetch_partition(transport, headers, timeout, secret_words):
    columns = ["url", "status", "content", "charset", "elapsed_ms", "error"]

    def run(batches):
        for pdf in batches:
            out, held = [], 0
            for url in pdf["url"]:
                start = time.monotonic()
                try:
                    status, content, charset = transport(url, headers, timeout)
                    error = None if status == 200 else f"HTTP {status}"
                except Exception as exc:
                    status, content, charset, error = None, None, None, f"{type(exc).__name__}: {exc}"
                for word in secret_words:
                    if error and word:
                        error = error.replace(word, "***")
                elapsed = int((time.monotonic() - start) * 1000)
                out.append((url, status, content, charset, elapsed, error))
                held += len(content or b"")
                if held >= BATCH_BYTES:
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
            yield pd.DataFrame(out, columns=columns)

    return run


def deal_by_host(urls: DataFrame, tasks: int, slots_per_host: int) -> DataFrame:
    """``urls`` in ``tasks`` partitions, those of one host in at most ``slots_per_host`` of them."""
    host = F.coalesce(F.try_parse_url(F.col("url"), F.lit("HOST")), F.lit(""))
    slot = F.pmod(F.xxhash64("url"), F.lit(max(1, min(int(slots_per_host), tasks))))
    # the exact partition is named: adaptive execution neither merges such partitions nor hashes two slots into one
    return urls.repartitionById(tasks, F.pmod(F.xxhash64(host) + slot, F.lit(tasks)).cast("int"))


def fetch_urls(urls: DataFrame, transport=None, headers=None, timeout=30.0, partitions=None, secrets=(),
               slots_per_host=4) -> DataFrame:
    """Fetch every distinct ``url`` of ``urls``; one row per URL with status, body, charset and error.

    ``headers`` may carry credentials; they are sent but never stored, and
    ``secrets`` are masked in error texts.  ``slots_per_host`` bounds how
    many partitions (and so concurrent tasks) share one host.  There are
    ``partitions`` tasks, by default at least one for every core.
    """
    spark = urls.sparkSession
    tasks = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    fn = _fetch_partition(transport or urllib_transport, dict(headers or {}), timeout, tuple(secrets))
    return deal_by_host(distinct, tasks, slots_per_host).mapInPandas(fn, FETCHED_SCHEMA)


def bearer(token):
    return {"Authorization": f"Bearer {token}"} if token else {}
