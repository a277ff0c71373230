"""Format conversations as training text with a loss mask. All rendered text is validated by a round-trip parse."""

import hashlib
from collections.abc import Collection, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    floor,
    lit,
    make_valid_utf8,
)

from tilth.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate, unescape
from tilth.llm.tasks import map_rows
from tilth.operators.reshape import union_by_name

TURNS_PER_PART = 256

_PART_SCHEMA = (
    "conv_id bigint, section bigint, part int, is_whole boolean, text string,"
    " loss_mask array<struct<start: bigint, end: bigint>>"
)
_SUMMARY_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation as ``text``, with a ``loss_mask`` of the character spans written by ``trained_roles``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or text
    is treated as empty, null turn numbers sort last, and rows with a null ID form one conversation. Rows with the same
    turn number are all kept, including duplicates, and ordered by role and text. Text is never truncated, and empty
    input produces no rows.

    Turns are partitioned into ``section``s of ``turns_per_part`` turn numbers. Each section is formatted independently
    and split into ``part``s of at most that many rows. To reassemble a conversation, concatenate its texts ordered by
    section (nulls last) and part. Most conversations produce a single row in section 0, flagged ``is_whole``.
    """
    normalised_df = turns_df.select(
        col("conv_id").cast("bigint"),
        floor(col("turn") / turns_per_part).alias("section"),
        lit(False).alias("is_notice"),
        "turn",
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    # Add a sentinel row to section 0 if the conversation has other sections, so it is not flagged is_whole.
    split_ids_df = (
        normalised_df.filter(~col("section").eqNullSafe(0)).select("conv_id").distinct()
    )
    sentinels_df = split_ids_df.withColumns({"section": lit(0), "is_notice": lit(True)})
    partitioned_df = union_by_name([normalised_df, sentinels_df]).repartition(
        "conv_id", "section"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "section", desc("is_notice"), "turn", "role", "text"
    )
    return map_rows(
        sorted_df,
        partial(
            _format_partition,
            template=template,
            trained=trained_roles,
            size=turns_per_part,
        ),
        _PART_SCHEMA,
    )


def summarise_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute counts and digests of each conversation's parsed turns and of the text covered by its loss mask.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the
    unescaped text covered by the mask. A digest must be computed sequentially, so the parts of a long conversation
    stream through a single task, one at a time. Conversations flagged ``is_whole`` are not shuffled again.
    """
    split_df = formatted_df.filter(~col("is_whole")).repartition("conv_id")
    split_df = split_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    summarise = partial(_summarise_partition, template=template)
    subset_dfs = (formatted_df.filter("is_whole"), split_df)
    return union_by_name(
        [
            map_rows(
                df.select("conv_id", "text", "loss_mask"), summarise, _SUMMARY_SCHEMA
            )
            for df in subset_dfs
        ]
    )


def _format_partition(
    rows: Iterator[tuple], template: ChatTemplate, trained: Collection[str], size: int
) -> Iterator[tuple]:
    sentinel_key = None
    for (conv_id, section, is_sentinel), group in groupby(rows, itemgetter(0, 1, 2)):
        if is_sentinel:
            sentinel_key = (conv_id, section)
            continue
        turns, part = (row[-2:] for row in group), 0
        next_chunk = list(islice(turns, size))
        while chunk := next_chunk:
            next_chunk = list(islice(turns, size))
            is_whole = (
                section == 0
                and sentinel_key != (conv_id, section)
                and part == 0
                and not next_chunk
            )
            text, parsed = template.render(chunk)
            loss_mask = [
                (turn.start, turn.end) for turn in parsed if turn.role in trained
            ]
            yield conv_id, section, part, is_whole, text, loss_mask
            part += 1


def _summarise_partition(
    rows: Iterator[tuple], template: ChatTemplate
) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, loss_mask in parts:
            parsed = template.parse(text)
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in loss_mask
            )
            turns_hash.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn in parsed).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
