"""SimHash fingerprinting and Hamming distance search with built-in Spark expressions."""

from collections import defaultdict, deque
from collections.abc import Collection
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, explode, expr, get, getbit, lit

N_BLOCKS, BLOCK_BITS = 4, 16
# A bitmap of this many 64-bit words fits in the CPU cache, unlike a hash table.
BITMAP_WORDS = 2**16
# The JVM only JIT-compiles short methods, so each projection reads only a few hashes, and every few
# projections a single-row generator forces Spark's codegen to start a new method.
HASHES_PER_STEP, STEPS_PER_METHOD = 6, 2


def with_fingerprints(df: DataFrame, sizes: Collection[int]) -> DataFrame:
    """Add a `simhash_<size>` column per size, over that many hashes of `features` from index `at`.

    A bit is set if it is set in more than half of the hashes; positions past the end of the array
    count as zero. All 64 bits are counted in parallel by bit-sliced counters, with one long per
    binary digit of the counts. Counts accumulate from one size to the next, so computing all sizes
    costs little more than computing the largest.
    """
    counter, fingerprints = _BitCounter(), []
    for size in sorted(set(sizes)):
        counter.count_up_to(size)
        fingerprints.append(f"{counter.majority()} AS simhash_{size}")
    columns = df.columns
    df = df.selectExpr(
        "*", f"slice(features, at + 1, {max(sizes, default=0)}) AS hashes"
    )
    for step, exprs in sorted(counter.steps.items()):
        if step % STEPS_PER_METHOD == 0:
            exprs = [f"explode(array(0)) AS step_{step}", *exprs]
        df = df.selectExpr("*", *exprs)
    return df.selectExpr(*columns, *fingerprints)


def build_hamming_index(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build a multi-index (Norouzi et al., CVPR 2012) over rows with `size` and `fingerprint`.

    Two fingerprints within `radius` have a block that differs by at most radius // `N_BLOCKS` bits,
    so each block is indexed under every value within that distance. If `radius` is less than
    `N_BLOCKS`, one of the first radius + 1 blocks matches exactly. Indexes with different radii can
    be unioned.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // N_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n_bits)
    ]
    entries = _explode_blocks(fingerprints, min(radius + 1, N_BLOCKS))
    entries = entries.withColumn("flip", explode(lit(flip_masks)))
    entries = entries.withColumns(
        {"block": expr("block ^ flip"), "radius": lit(radius)}
    )
    return entries.drop("flip", "size").withColumnRenamed("fingerprint", "indexed")


def join_within_radius(fingerprints: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to the indexed rows of equal `size` within their radius, once per matching block."""
    pairs = (
        _explode_blocks(fingerprints, N_BLOCKS)
        .filter(_bitmap_prefilter(index))
        .join(index, "block")
    )
    return pairs.filter("bit_count(fingerprint ^ indexed) <= radius")


def _bitmap_prefilter(index: DataFrame) -> Column:
    """Return a hash bitmap predicate that accepts every indexed `block`, with few false positives."""
    word = F.hash("block").bitwiseAND(BITMAP_WORDS - 1)
    bit = "block & 63"
    zeros = index.sparkSession.range(BITMAP_WORDS, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    masks = index.select(
        word.alias("word"), expr(f"shiftleft(1L, {bit}) AS bits")
    ).union(zeros)
    words = masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitmap = words.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return getbit(get(bitmap, word), expr(bit)) == 1


def _explode_blocks(fingerprints: DataFrame, n_blocks: int) -> DataFrame:
    """Explode to one row per `block`, a join key packing the size, bit offset and block bits.

    The key is packed with shifts because Spark's arithmetic overflow checks would cost more than
    the rest of the lookup.
    """
    bits = f"int(shiftright(fingerprint, first_bit) & {2**BLOCK_BITS - 1})"
    block = expr(f"shiftleft(shiftleft(size, 6) | first_bit, {BLOCK_BITS}) | {bits}")
    bit_offsets = lit([i * BLOCK_BITS for i in range(n_blocks)])
    exploded = fingerprints.withColumn("first_bit", explode(bit_offsets))
    return exploded.withColumn("block", block).drop("first_bit")


class _BitCounter:
    """Builds SQL expressions, grouped in `steps`, that count set bits per position in a hash window."""

    def __init__(self):
        self.steps: dict[int, list[str]] = defaultdict(list)
        self._step_of: dict[str, int] = {}
        self._digits: list[str] = []
        self._size = 0

    def count_up_to(self, size: int) -> None:
        """Add the remaining hashes up to `size` to the lowest digit and propagate the carries."""
        carries = [
            self._define(f"coalesce(get(hashes, {n}), 0L)", n // HASHES_PER_STEP)
            for n in range(self._size, size)
        ]
        for position in range(size.bit_length()):
            pending, carries = (
                deque(carries + self._digits[position : position + 1]),
                [],
            )
            while len(pending) > 1:
                terms = [pending.popleft() for _ in range(min(3, len(pending)))]
                carry_expr = " | ".join(
                    f"({a} & {b})" for a, b in combinations(terms, 2)
                )
                pending.append(self._define(" ^ ".join(terms), self._after(terms)))
                carries.append(self._define(carry_expr, self._after(terms)))
            self._digits[position : position + 1] = pending
        self._size = size

    def majority(self) -> str:
        """Define a column of the bits whose count exceeds half the size, and return its name.

        The counts are compared one binary digit at a time.
        """
        exceeds = "0L"
        for position, digit in enumerate(self._digits):
            exceeds = (
                f"({digit} {'&' if self._size // 2 >> position & 1 else '|'} {exceeds})"
            )
        return self._define(exceeds, self._after(self._digits))

    def _after(self, columns: list[str]) -> int:
        return 1 + max(self._step_of[name] for name in columns)

    def _define(self, expression: str, step: int) -> str:
        name = f"bits_{len(self._step_of)}"
        self._step_of[name] = step
        self.steps[step].append(f"{expression} AS {name}")
        return name
