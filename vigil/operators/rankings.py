"""Top-k rankings by row count.

A ranking is ``groupBy(key).count()`` followed by a per-group ``row_number() <= k``.
Spark plans the row-number filter as a ``WindowGroupLimit`` on both sides of the
exchange, so each task ships at most ``k`` candidates per ranking; the partial
aggregation before the shuffle keeps one row per distinct key per task. Ties are broken
by the key as text, ascending, so results do not depend on the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Well-known service names of destination ports, keyed by port text.
PORT_NAMES = {
    "21": "FTP", "22": "SSH", "23": "Telnet", "25": "SMTP", "53": "DNS", "80": "HTTP",
    "110": "POP3", "143": "IMAP", "443": "HTTPS", "445": "SMB", "3306": "MySQL",
    "3389": "RDP", "5900": "VNC", "8080": "HTTP Proxy",
}


def port_label(port: Column, names: dict[str, str] | None = None) -> Column:
    """``'PORT (NAME)'`` for a known port, ``'PORT (Unknown)'`` otherwise.

    The name table is a literal map inside the expression: no join and no shuffle.
    """
    table = F.create_map(*[F.lit(x) for kv in (names or PORT_NAMES).items() for x in kv])
    name = F.coalesce(F.try_element_at(table, port), F.lit("Unknown"))
    return F.format_string("%s (%s)", port, name)


def top_k_counts(df: DataFrame, keys: dict[str, Column], k: int = 10,
                 count_col: str = "n") -> DataFrame:
    """Rank several keys of one table at once: ``(ranking, rank, key, n)``.

    ``keys`` maps a ranking name to the key column it counts. The table is scanned once:
    each row is unpivoted into one ``(ranking, key)`` pair per ranking, null keys are
    dropped, and a single aggregation counts them all.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("ranking"), col.cast("string").alias("key"))
        for name, col in keys.items()]))
    counted = (df.select(pairs.alias("p")).select("p.ranking", "p.key")
                 .where(F.col("key").isNotNull())
                 .groupBy("ranking", "key").agg(F.count(F.lit(1)).alias(count_col)))
    order = Window.partitionBy("ranking").orderBy(F.desc(count_col), F.asc("key"))
    return (counted.withColumn("rank", F.row_number().over(order))
                   .where(F.col("rank") <= k)
                   .select("ranking", "rank", "key", count_col))


def top_k(df: DataFrame, key: Column, k: int = 10, count_col: str = "n") -> DataFrame:
    """The ``k`` most frequent non-null values of ``key``: ``(rank, key, n)``."""
    return top_k_counts(df, {"_": key}, k, count_col).drop("ranking")
