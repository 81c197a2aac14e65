"""Fixed-window request limits over the request feeds.

Two policies guard the service: ``auth`` (logins and registrations, keyed by
client address, 8 per minute) and ``transactions`` (all scans, keyed by the
signed-in user, else the address, 30 per minute). Windows are UTC clock
minutes. Within a window the first ``limit`` requests by ``(ts, seq)`` are
admitted and the rest throttled; nothing queues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.functions.common import is_blank
from circulo.functions.ranking import rank_within
from circulo.operators.requests import once
from circulo.policy import DEFAULT_POLICY, Policy
from circulo.sources.tables import Tables

ANONYMOUS = "anonymous"
AUTH_KINDS = ("LOGIN", "REGISTER")


def scan_limiter_key() -> Column:
    return F.when(~is_blank("user_name"), F.col("user_name")).otherwise(F.coalesce("client_ip", F.lit(ANONYMOUS)))


def auth_limiter_key() -> Column:
    return F.coalesce("client_ip", F.lit(ANONYMOUS))


def limited_requests(scans: DataFrame, api_requests: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Requests that a limiter covers, with their policy, key, limit and window."""
    auth = api_requests.filter(F.col("kind").isin(*AUTH_KINDS)).select(
        F.lit("api_requests").alias("source"),
        "seq",
        "ts",
        F.lit("auth").alias("policy"),
        auth_limiter_key().alias("limiter_key"),
        F.lit(policy.auth_limit).alias("limit"),
    )
    transactions = scans.select(
        F.lit("scans").alias("source"),
        "seq",
        "ts",
        F.lit("transactions").alias("policy"),
        scan_limiter_key().alias("limiter_key"),
        F.lit(policy.scan_limit).alias("limit"),
    )
    return auth.unionByName(transactions).withColumn("window_start", F.date_trunc("minute", "ts"))


def request_quota(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Admit or throttle every limited request.

    Requests are numbered within their (policy, key, minute) with the
    hot-group-safe :func:`rank_within`, cut by second, so one very busy
    address does not land in a single task.
    """
    reqs = limited_requests(once(t.scans), once(t.api_requests), policy)
    ranked = rank_within(
        reqs,
        ["policy", "limiter_key", "window_start"],
        [F.asc("ts"), F.asc("seq"), F.asc("source")],
        F.date_trunc("second", "ts"),
    )
    return ranked.select(
        "source",
        "seq",
        "policy",
        "limiter_key",
        "window_start",
        (F.col("position") <= F.col("limit")).alias("admitted"),
    )


def quota_windows(limited: DataFrame) -> DataFrame:
    """Per (policy, key, minute): requests, admitted and throttled counts."""
    return (
        limited.groupBy("policy", "limiter_key", "window_start")
        .agg(F.count(F.lit(1)).alias("requests"), F.first("limit").alias("limit"))
        .select(
            "policy",
            "limiter_key",
            "window_start",
            "requests",
            F.least("requests", F.col("limit").cast("long")).alias("admitted"),
            (F.col("requests") - F.least("requests", F.col("limit").cast("long"))).alias("throttled"),
        )
    )


REQUEST_QUOTA_SQL = """
WITH r AS (
  SELECT 'api_requests' AS source, seq, ts, 'auth' AS policy, coalesce(client_ip, 'anonymous') AS limiter_key, 8 AS lim
  FROM (SELECT DISTINCT * FROM api_requests) a WHERE kind IN ('LOGIN', 'REGISTER')
  UNION ALL
  SELECT 'scans', seq, ts, 'transactions',
         CASE WHEN user_name IS NOT NULL
                   AND regexp_replace(user_name, '^[\\s\\x{0B}\\x{85}\\p{Z}]+|[\\s\\x{0B}\\x{85}\\p{Z}]+$', '', 'g') <> ''
              THEN user_name ELSE coalesce(client_ip, 'anonymous') END, 30
  FROM (SELECT DISTINCT * FROM scans) s)
SELECT source, seq, policy, limiter_key, date_trunc('minute', ts) AS window_start,
       row_number() OVER (PARTITION BY policy, limiter_key, date_trunc('minute', ts) ORDER BY ts, seq, source) <= lim
         AS admitted
FROM r
"""
