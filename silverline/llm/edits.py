"""Edit distance of two texts up to a small bound, as a bit-parallel automaton.

The automaton reads one text letter by letter. Its whole state is one number: a
field of bits for each count of edits, and in each field a bit for each
diagonal of the band, set where the other text can be reached with so many
edits. One step moves all diagonals at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A state with more edits doesn't fit into 64 bits.
MOST_EDITS = 4
# Common starts of up to two to this power are left out.
_STEPS = 15


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _common_start(a: Column, b: Column) -> Column:
    """Characters that two texts have in common at their start, found by halving steps."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(_STEPS))))
    same = lambda at, size: (F.substring(a, at + 1, size) == F.substring(b, at + 1, size)) & (at + size <= F.least(F.char_length(a), F.char_length(b)))
    return F.aggregate(steps, F.lit(0), lambda at, size: F.when(same(at, size), at + size).otherwise(at))


def _differing(a: Column, b: Column) -> Column:
    """Two texts without their common start and end, which don't change the distance, as a struct."""
    def cut(x: Column) -> Column:
        rest = F.struct(*(F.reverse(F.substring(text, x["start"] + 1, F.char_length(text))).alias(name) for name, text in (("a", a), ("b", b))))
        return let(rest, lambda r: let(_common_start(r["a"], r["b"]), lambda end: F.struct(
            *(F.substring(r[name], end + 1, F.char_length(r[name])).alias(name) for name in "ab"))))

    return let(F.struct(_common_start(a, b).alias("start")), cut)


def edit_distance(a: Column, b: Column, most: int) -> Column:
    """Insertions, deletions and replacements of characters between two texts, or ``most + 1`` if there are more."""
    if not 0 <= most <= MOST_EDITS:
        raise ValueError(f"at most {MOST_EDITS} edits can be told apart")
    width = 2 * most + 1
    field = width + 1  # one bit stays free, so that no diagonal moves into the next field
    firsts = sum(1 << field * e for e in range(most + 1))
    used = F.lit(firsts * ((1 << width) - 1)).cast("long")

    def skipping(state: Column) -> Column:
        """With characters of ``a`` that ``b`` lacks left out."""
        for _ in range(most):
            state = let(state, lambda s: s.bitwiseOR(F.shiftleft(s, field + 1).bitwiseAND(used)))
        return state

    def step(state: Column, place: Column, x: Column) -> Column:
        letter = F.get(x["b"], place)
        equal = F.lit(0).cast("long")
        for t in range(width):
            equal = equal + F.when(F.get(x["a"], place + (t - most)) == letter, F.lit(firsts << t).cast("long")).otherwise(F.lit(0).cast("long"))
        edited = F.shiftleft(state, field).bitwiseOR(F.shiftleft(state, field - 1)).bitwiseAND(used)
        return F.when(state == 0, state).otherwise(skipping(state.bitwiseAND(equal).bitwiseOR(edited)))

    def distance(x: Column) -> Column:
        start = sum(1 << field * e + most + d for e in range(most + 1) for d in range(e + 1))
        places = F.slice(F.sequence(F.lit(0), F.size(x["b"])), F.lit(1), F.size(x["b"]))
        end = F.aggregate(places, F.lit(start).cast("long"), lambda state, place: step(state, place, x))
        last = (F.size(x["a"]) - F.size(x["b"]) + most).cast("int")

        def fewest(state: Column) -> Column:
            found = F.lit(most + 1)
            for e in reversed(range(most + 1)):
                found = F.when(F.call_function("shiftright", state, last + field * e).bitwiseAND(F.lit(1).cast("long")) == 1, e).otherwise(found)
            return found

        return let(end, fewest)

    letters = lambda text: F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ""))
    near_length = F.abs(F.char_length(a) - F.char_length(b)) <= most
    return F.when(a == b, 0).when(~near_length, most + 1).otherwise(
        let(_differing(a, b), lambda x: let(F.struct(letters(x["a"]).alias("a"), letters(x["b"]).alias("b")), distance)))
