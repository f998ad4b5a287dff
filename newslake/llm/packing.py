"""Packing documents into as few training sequences as possible.

The work is split by what grows.  Tokenising and numbering pieces grows with the
corpus and runs in Spark; the packing plan is made from the histogram of piece
lengths, which has at most ``capacity`` entries however large the corpus is.

The plan solves the configuration linear program: a configuration is a multiset
of lengths that fits one sequence, and the program asks for the fewest sequences
that cover every length's count.  Multiplicative weights hold a price per length;
each round, a knapsack over the capacity finds the configuration worth most at
these prices, it is used for a share of what is left to cover, and covered
lengths get cheaper.  Rounding fills whole copies of the chosen configurations
with actual lengths, and the few pieces left over go where they fit best.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.tokens import tokenizer_path, word_tokenizer
from newslake.llm.workers import prepare_workers
from newslake.session import staged
from newslake.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 1
# Steps of length that the linear program tells apart, as a share of the capacity.
LENGTH_CLASSES = 64
# Share of a length's open demand that one round may cover, and how fast prices fall.
STEP, PRICE_DECAY = 0.5, 2.0

PIECES = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place_in_part long"
)


def best_configuration(prices: np.ndarray, most: np.ndarray, capacity: int) -> np.ndarray:
    """Copies of each size 1..``capacity`` whose total fits and whose total price is greatest.

    ``prices[s]`` is what one piece of size ``s`` is worth and ``most[s]`` how many there are.
    Copies are offered in bundles of 1, 2, 4 ..., so sizes that repeat can fill a sequence.
    """
    value = np.zeros(capacity + 1)
    bundles, taken = [], []
    for size in np.flatnonzero((most[: capacity + 1] > 0) & (prices[: capacity + 1] > 0)):
        copies = 1
        while copies * size <= capacity and copies <= most[size]:
            weight = copies * size
            better = value[: capacity + 1 - weight] + copies * prices[size] > value[weight:] + 1e-12
            taken.append((weight, better))
            value[weight:][better] = (value[: capacity + 1 - weight] + copies * prices[size])[better]
            bundles.append((size, copies))
            copies *= 2
    chosen = np.zeros(capacity + 1, dtype=np.int64)
    room = int(value.argmax())
    for (size, copies), (weight, better) in zip(reversed(bundles), reversed(taken), strict=True):
        if room >= weight and better[room - weight]:
            chosen[size] += copies
            room -= weight
    return np.minimum(chosen, most[: capacity + 1])


def fractional_configurations(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, from multiplicative weights.

    ``demand[s]`` counts pieces of size ``s``; prices start in proportion to size.
    """
    left = demand.astype(float)
    sizes = np.arange(capacity + 1)
    covered = np.zeros(capacity + 1)
    found = []
    while (left >= 1).any():
        prices = sizes * np.exp(-PRICE_DECAY * covered) * (left >= 1)
        config = best_configuration(prices, np.floor(left).astype(np.int64), capacity)
        used = config > 0
        times = max(1.0, STEP * float((left[used] / config[used]).min()))
        found.append((config, times))
        left[used] -= times * config[used]
        covered[used] += times * config[used] / demand[used]
    return found


class _Lengths:
    """Counts of pieces by exact length, with the longest one that fits a gap."""

    def __init__(self, histogram: dict[int, int]):
        self.counts = {length: n for length, n in histogram.items() if n > 0}
        self.order = sorted(self.counts)

    def longest(self, room: int, above: int = 0, held: dict[int, int] | None = None) -> int | None:
        """The longest length in (``above``, ``room``] with a piece not among those ``held``."""
        i = bisect_right(self.order, room) - 1
        while i >= 0 and self.order[i] > above:
            length = self.order[i]
            if self.counts[length] > (held or {}).get(length, 0):
                return length
            i -= 1
        return None

    def take(self, held: dict[int, int], most: float) -> int:
        """Remove as many copies of the held lengths as there are, ``most`` at most."""
        times = int(min([most, *(self.counts[length] // n for length, n in held.items())]))
        for length, n in held.items():
            self.counts[length] -= times * n
            if not self.counts[length]:
                del self.counts[length]
                self.order.pop(bisect_right(self.order, length) - 1)
        return times


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths in each) for every kind of sequence; covers the histogram exactly.

    Each entry uses up a length or a configuration, so the plan's size depends on
    the capacity and not on the number of pieces.
    """
    step = max(1, capacity // LENGTH_CLASSES)
    classes = capacity // step
    demand = np.zeros(classes + 1, dtype=np.int64)
    for length, n in histogram.items():
        demand[min(classes, -(-length // step))] += n
    lengths, plan = _Lengths(histogram), []

    def fill(wanted: list[int], times: float) -> None:
        while times >= 1 and lengths.order:
            held: dict[int, int] = {}
            room = capacity
            for size in wanted:
                top = min(room, capacity if size == classes else size * step)
                length = lengths.longest(top, (size - 1) * step, held)
                if length:
                    held[length] = held.get(length, 0) + 1
                    room -= length
            if held:  # the last piece may be exchanged for one that fits better
                last = min(held)
                held[last] -= 1
                room += last
                if not held[last]:
                    del held[last]
            while (length := lengths.longest(room, 0, held)) is not None:
                held[length] = held.get(length, 0) + 1
                room -= length
            done = lengths.take(held, times)
            plan.append((done, [length for length in sorted(held, reverse=True) for _ in range(held[length])]))
            times -= done

    configurations = fractional_configurations(demand, classes)
    largest = [int(np.flatnonzero(config)[-1]) for config, _ in configurations]
    for i in sorted(range(len(configurations)), key=lambda i: -largest[i]):
        config, times = configurations[i]
        fill([int(s) for s in np.flatnonzero(config)[::-1] for _ in range(config[s])], np.floor(times))
    fill([], float("inf"))
    return plan


def _length_ranges(plan: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """One row per place in a kind of sequence: which pieces of its length go there, by rank from ``first``."""
    rows, used, sequence = [], {}, 0
    for times, members in plan:
        offset = 0
        for length in members:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def _cut_into_pieces(path: str, capacity: int):
    """A ``mapInPandas`` function that tokenises documents and cuts only those longer than ``capacity``."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches):
        part, seen = TaskContext.get().partitionId(), {}
        tokenizer = word_tokenizer(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokenizer.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at : at + 4 * capacity]
                    length = len(cut) // 4
                    place = seen[length] = seen.get(length, -1) + 1
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(cut), part, place))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return pieces


def pack_documents(
    docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its text's ids and one end mark (a null text counts as empty, so
    each row has at least the mark).  Only documents longer than ``capacity`` are
    cut.  Ids may be null or repeat; each row is packed on its own.  Other columns
    are ignored.  An empty table gives no rows.

    Returns doc_id, piece, start (the document's tokens before the piece), length,
    ids_crc32, sequence_id and offset (the piece's place in its sequence, gapless from 0).
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    pieces = staged(rows.mapInPandas(_cut_into_pieces(path, capacity), PIECES), "pieces")

    # Pieces of one length are numbered by task and by place within the task, so a
    # length that a third of all pieces share is never gathered anywhere.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    histogram = {r.length: r.n for r in starts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranges = {
        length: (own["first"].to_numpy(), own["sequence"].to_numpy(), own["offset"].to_numpy())
        for length, own in _length_ranges(packing_plan(histogram, capacity)).groupby("length")
    }

    def place(batches):
        for batch in batches:
            rank = (batch.pop("before") + batch.pop("place_in_part")).to_numpy()
            sequence, offset = np.zeros(len(batch), "int64"), np.zeros(len(batch), "int64")
            for length, rows in batch.groupby("length").indices.items():
                first, sequences, offsets = ranges[length]
                at = np.searchsorted(first, rank[rows], side="right") - 1
                sequence[rows] = sequences[at] + rank[rows] - first[at]
                offset[rows] = offsets[at]
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), sequence_id=sequence, offset=offset)

    numbered = pieces.join(starts.select("length", "part", "before"), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "before", "place_in_part"
    )
    return numbered.mapInPandas(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
