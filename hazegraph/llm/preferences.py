"""Formatting pairs of a chosen and a rejected conversation for preference training.

Everything is done by built-in functions, and the texts are shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegraph.operators.keyed import prepare_join_side
from hazegraph.operators.ordered import with_running_aggregates_by_rank


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is opening, role, separator, text, closing and trailer. The default is ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    trailer: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""

        def written(turn: Column) -> Column:
            header = F.lit(self.opening), turn["role"], F.lit(self.separator)
            return F.concat(*header, turn["text"], F.lit(self.closing + self.trailer))

        return F.array_join(F.transform(turns, written), "")

    def loss_mask(self, turns: Column) -> Column:
        """The character spans of `render` with the text and closing of the trained roles' turns."""

        def advance(done: Column, turn: Column) -> Column:
            start = (
                done["length"]
                + len(self.opening + self.separator)
                + F.length(turn["role"])
            )
            end = start + F.length(turn["text"]) + len(self.closing)
            span = F.struct(start.alias("start"), end.alias("end"))
            is_trained = turn["role"].isin(*self.trained_roles)
            spans = F.when(is_trained, F.array_append(done["spans"], span)).otherwise(
                done["spans"]
            )
            return F.struct(
                (end + len(self.trailer)).alias("length"), spans.alias("spans")
            )

        nothing = F.struct(F.lit(0), F.array()).cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        return F.aggregate(turns, nothing, advance)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render the turns that both sides begin with once, as the prompt, and the rest as completions.

    Both tables have `conv_id`, `turn`, `role` and `text`, and the same `conv_id` makes a pair. Two
    turns are the same if number, role and text are. The result has `conv_id`, `part`, `prompt`,
    `prompt_turns`, `chosen`, `rejected`, and as `chosen_mask` and `rejected_mask` the spans of
    each completion that bear loss, in characters from zero with the end excluded.

    A pair is one row with `part` 0. One with more than `turns_per_row` distinct turns goes on in
    further parts, whose texts are to be concatenated, so that no task holds a pair of any size.

    Identical sides have empty completions, and a missing side is empty, as is then the prompt. Null
    texts and roles are empty. Repeated rows count once. Null turn numbers come first, and turns of
    one number are ordered by a hash of their content. Rows without a `conv_id` form one pair.
    """
    turns = _select_turns(chosen, is_chosen=True).union(
        _select_turns(rejected, is_chosen=False)
    )
    turn = F.struct("place.turn", "place.content", "role", "text")
    sides = (
        turns.join(
            prepare_join_side(_assign_overflow_parts(turns, turns_per_row)),
            "place",
            "left",
        )
        .groupBy(F.col("place.conv_id"), F.coalesce("part", F.lit(0)).alias("part"))
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("is_chosen"), turn))).alias(
                "chosen"
            ),
            F.sort_array(F.collect_set(F.when(~F.col("is_chosen"), turn))).alias(
                "rejected"
            ),
            F.bool_and("diverged").alias("diverged"),
        )
    )
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    common = F.array_position(F.array_append(same, False), False) - 1
    shared = F.col("prompt_turns")
    rests = {
        side: F.slice(side, shared + 1, F.size(side)) for side in ("chosen", "rejected")
    }
    return sides.withColumn(
        "prompt_turns", F.when(F.col("diverged"), 0).otherwise(common).cast("int")
    ).select(
        "conv_id",
        "part",
        template.render(F.slice("chosen", 1, shared)).alias("prompt"),
        shared,
        *[template.render(rest).alias(side) for side, rest in rests.items()],
        *[
            template.loss_mask(rest).alias(f"{side}_mask")
            for side, rest in rests.items()
        ],
    )


def _select_turns(conversations: DataFrame, is_chosen: bool) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    place = F.struct("conv_id", "turn", F.xxhash64(role, text).alias("content")).alias(
        "place"
    )
    return conversations.select(place, role, text, F.lit(is_chosen).alias("is_chosen"))


def _assign_overflow_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """For turns after a pair's first part: the `part`, and if the sides `diverged` before it.

    Only the pairs that have too many rows for one part are sorted to find out.
    """
    sizes = turns.groupBy(F.col("place.conv_id").alias("pair")).count()
    long_pairs = prepare_join_side(
        sizes.filter(F.col("count") > turns_per_row).select("pair")
    )
    one_sided = F.min("is_chosen") == F.max("is_chosen")
    places = (
        turns.join(
            long_pairs, F.col("place.conv_id").eqNullSafe(F.col("pair")), "left_semi"
        )
        .groupBy("place")
        .agg(one_sided.alias("one_sided"))
    )
    counted = with_running_aggregates_by_rank(
        places.withColumn("conv_id", F.col("place.conv_id")),
        ["conv_id"],
        ["place.turn", "place.content"],
        earlier=(F.sum, F.lit(1)),
        diverged=(F.max, F.col("one_sided")),
    )
    part = F.floor(F.col("earlier") / turns_per_row).alias("part")
    return counted.select("place", part, "diverged").filter(F.col("part") > 0)
