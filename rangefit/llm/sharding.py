"""Placing documents on shards by a permutation-filled lookup table.

The table has a prime number of slots. Each shard has its own preference order over all slots, and
the shards take turns claiming the first free slot they prefer, heavier shards more often. Adding
or removing a shard therefore moves few slots besides its own. The table has a fixed size and is
broadcast, so placing a document is one hash and one lookup, whatever the source it comes from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537
SHARDS = 64


def shard_names(count: int = SHARDS) -> dict[str, float]:
    """Names and equal weights for ``count`` shards."""
    return {f"shard-{k:05d}": 1.0 for k in range(count)}


def lookup_table(shards: Mapping[str, float], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard (in order of name) that owns each slot; ``slots`` must be prime."""
    names = sorted(shards)
    if not names or min(shards.values()) <= 0:
        raise ValueError("sharding needs at least one shard, and positive weights")
    if len(names) > slots:
        raise ValueError(f"{len(names)} shards do not fit a table of {slots} slots")
    place, step = [], []
    for name in names:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        place.append(int.from_bytes(digest[:8], "little") % slots)
        step.append(int.from_bytes(digest[8:], "little") % (slots - 1) + 1)
    heaviest = max(shards.values())
    share = [shards[n] / heaviest for n in names]
    credit = [0.0] * len(names)
    owner = [-1] * slots
    free = slots
    while free:
        for k in range(len(names)):
            credit[k] += share[k]
            if credit[k] < 1 or not free:
                continue
            credit[k] -= 1
            at = place[k]
            while owner[at] >= 0:
                at = (at + step[k]) % slots
            owner[at] = k
            place[k] = (at + step[k]) % slots
            free -= 1
    return np.array(owner, np.int32)


def assign_shards(
    docs: DataFrame, shards: Mapping[str, float] | None = None, slots: int = SLOTS
) -> DataFrame:
    """doc_id, slot and shard of every row of documents(doc_id, text).

    Rows with one doc_id go to one shard. A row without a doc_id is placed by its text, null text
    counting as empty.
    """
    shards = shards or shard_names()
    names = np.array(sorted(shards), object)
    table = pd.DataFrame({"slot": np.arange(slots), "shard": names[lookup_table(shards, slots)]})
    owners = docs.sparkSession.createDataFrame(table, "slot long, shard string")
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.coalesce("text", F.lit(""))))
    placed = docs.select("doc_id", F.pmod(F.xxhash64(key), F.lit(slots)).alias("slot"))
    return placed.join(F.broadcast(owners), "slot").select("doc_id", "slot", "shard")
