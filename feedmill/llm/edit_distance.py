"""Whether two texts are within a few edits of each other, as an expression of built-in functions."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.columns import bind

# The band of 2 * edits + 1 cells, and a carry, must fit into a signed 64-bit integer.
MAX_EDITS = 30


def within_edit_distance(one: Column, other: Column, max_edits: int) -> Column:
    """Whether at most ``max_edits`` insertions, deletions and replacements of code points make two texts equal.

    A shared beginning and ending change no distance, so they are cut off first.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"between 0 and {MAX_EDITS} edits can be allowed")
    middles = bind(
        bind(F.array(one, other), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    distance = bind(
        F.transform(middles, characters_of),
        lambda pair: _banded_distance(pair[0], pair[1], max_edits),
    )
    return F.when(F.abs(F.length(one) - F.length(other)) > max_edits, False).otherwise(
        distance <= max_edits
    )


def bigram_parities(text: Column) -> Column:
    """64 bits, each flipped by the pairs of neighbouring characters that hash to it. An edit flips four at most."""

    def parities(characters: Column) -> Column:
        def bit(character: Column, at: Column) -> Column:
            return F.call_function(
                "shiftleft",
                _long_literal(1),
                F.hash(character, F.get(characters, at + 1)),
            )

        return F.aggregate(
            F.transform(characters, bit),
            _long_literal(0),
            lambda bits, flipped: bits.bitwiseXOR(flipped),
        )

    return bind(characters_of(text), parities)


def characters_of(text: Column) -> Column:
    return F.when(text == "", F.array()).otherwise(F.split(text, ""))


def common_prefix_length(one: Column, other: Column) -> Column:
    """How many code points two texts begin with alike. Bytes are cheaper to cut, so their number is found first."""
    first = one.cast("binary")
    second = other.cast("binary")

    def extend(shared: Column, bit: Column) -> Column:
        longer = shared + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.substring(first, 1, longer) == F.substring(second, 1, longer), longer
        ).otherwise(shared)

    def whole_characters(begun: Column) -> Column:
        # The shared bytes can end inside two characters that differ.
        return F.when(
            F.substring(one, 1, begun) == F.substring(other, 1, begun), begun
        ).otherwise(begun - 1)

    n_bytes = F.aggregate(
        F.sequence(F.log2(F.octet_length(one) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        extend,
    )
    return bind(
        F.length(F.substring(first, 1, n_bytes).cast("string")), whole_characters
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Both texts, backwards, without the beginning that they share."""
    shared = common_prefix_length(pair[0], pair[1])
    return bind(
        shared,
        lambda length: F.transform(
            pair, lambda text: F.reverse(F.substr(text, length + 1))
        ),
    )


def _banded_distance(rows: Column, columns: Column, band: int) -> Column:
    """The edit distance of two lists if it is at most ``band``, else more. Their sizes differ by ``band`` at most.

    This is Hyyrö's diagonal form of Myers's algorithm. Only the cells within ``band`` of the diagonal
    are kept, as one bit each in ``up`` and ``down``: whether a cell is one more, or one less, than the
    cell above it. A whole column takes a few operations on those integers.
    """
    full = _long_literal((1 << 2 * band + 1) - 1)
    last_diagonal = band + F.size(rows) - F.size(columns)

    def equal_bits(character: Column, at: Column) -> Column:
        same = [
            F.get(rows, at + (bit - band)) == character for bit in range(2 * band + 1)
        ]
        return sum(
            F.when(equal, _long_literal(1 << bit)).otherwise(0)
            for bit, equal in enumerate(same)
        )

    def advance(state: Column, at: Column) -> Column:
        up, down = state["up"], state["down"]

        def unchanged_diagonals(equal: Column) -> Column:
            return _bitwise_or(
                (equal.bitwiseAND(up) + up).bitwiseXOR(up), equal, down
            ).bitwiseAND(full)

        def next_state(unchanged: Column) -> Column:
            rises = _bitwise_or(down, _bitwise_or(unchanged, up).bitwiseXOR(full))
            below = F.shiftright(unchanged, 1)
            return F.struct(
                _bitwise_or(
                    unchanged.bitwiseAND(up), _bitwise_or(below, rises).bitwiseXOR(full)
                ).alias("up"),
                below.bitwiseAND(rises).alias("down"),
                (state["distance"] + 1 - F.bit_get(unchanged, last_diagonal)).alias(
                    "distance"
                ),
            )

        # Values never fall along a diagonal, so one beyond the band stays there.
        advanced = bind(
            bind(equal_bits(columns[at], at), unchanged_diagonals), next_state
        )
        return F.when(state["distance"] > band, state).otherwise(advanced)

    start = F.struct(
        _long_literal((1 << 2 * band + 1) - (1 << band)).alias("up"),
        _long_literal((1 << band) - 1).alias("down"),
        F.abs(F.size(rows) - F.size(columns)).alias("distance"),
    )
    return F.aggregate(F.transform(columns, lambda _, at: at), start, advance)[
        "distance"
    ]


def _bitwise_or(*bits: Column) -> Column:
    return reduce(lambda some, more: some.bitwiseOR(more), bits)


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
