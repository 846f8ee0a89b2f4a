"""Small column expressions used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def join_access_modes(modes: Column) -> Column:
    """Access modes joined with ',' in input order; absent or empty gives ''."""
    return F.concat_ws(",", F.coalesce(modes, F.array().cast("array<string>")))


def join_command(argv: Column) -> Column:
    """Command words joined with single spaces; absent or empty gives ''."""
    return F.concat_ws(" ", F.coalesce(argv, F.array().cast("array<string>")))


def ipv4_to_long(server: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted IPv4 address, else null."""
    parts = [F.regexp_extract(server, _IPV4, i).try_cast("long") for i in range(1, 5)]
    valid = server.rlike(_IPV4)
    for p in parts:
        valid = valid & (p <= 255)
    value = parts[0] * F.lit(16777216) + parts[1] * F.lit(65536) + parts[2] * F.lit(256) + parts[3]
    return F.when(valid, value)


def _framed(c: Column) -> Column:
    # Length-prefixed text so that no two tuples share an encoding; 'N' marks null.
    txt = c.cast("string")
    return F.when(txt.isNull(), F.lit("N")).otherwise(F.concat(F.length(txt).cast("string"), F.lit(":"), txt))


def backend_id(*cols: Column) -> Column:
    """Nonzero 64-bit id that depends only on the given natural-key values.

    60 bits of the MD5 of an unambiguous encoding of the tuple, plus one.
    """
    key = F.concat_ws("|", *[_framed(c) for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long") + F.lit(1)


def volume_type(nfs_id: Column, iscsi_id: Column) -> Column:
    """NFS, ISCSI or Unknown from a volume's backend ids (0 means unused)."""
    return F.when(nfs_id != 0, "NFS").when(iscsi_id != 0, "ISCSI").otherwise("Unknown")


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)
