"""IPv4 profiling of an address column (no shuffle: one projection)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import ipv4


def with_ip_profile(df: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``ip_class, valid, is_private, is_rfc1918, default_mask, ip_number``.

    Invalid or null addresses stay, as class ``N/A``, valid/private ``N``, mask
    ``Not Applicable`` and a null number.
    """
    df = df.withColumn("ip_number", ipv4.ip_number(F.col(ip_col)))
    num = F.col("ip_number")
    return df.withColumns({
        "ip_class": ipv4.ip_class(num),
        "valid": ipv4.yes_no(num.isNotNull()),
        "is_private": ipv4.yes_no(ipv4.in_networks(num, ipv4.PRIVATE_NETWORKS,
                                                   ipv4.PRIVATE_EXCEPTIONS)),
        "is_rfc1918": ipv4.yes_no(ipv4.in_networks(num, ipv4.RFC1918_NETWORKS)),
    }).withColumn("default_mask", ipv4.default_mask(F.col("ip_class")))


def ip_profile(df: DataFrame, ip_col: str = "ip") -> DataFrame:
    """The address profile table: one row per input row, repeats kept."""
    return with_ip_profile(df, ip_col).select(
        F.col(ip_col).alias("ip"), "ip_class", "valid", "is_private", "is_rfc1918",
        "default_mask", "ip_number")
