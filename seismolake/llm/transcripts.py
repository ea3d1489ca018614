"""Parse raw transcripts into turns in a common chat format.

A transcript may be a single row or any number of pieces, which are grouped into sections. If there
are several sections, each is reduced to one Viterbi step matrix, and their boundary states are
decoded recursively from those matrices. This gives the most likely path through the whole
transcript without any task having to load more than one of its sections.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.batches import apply_arrow_udf
from seismolake.llm.speaker_model import (
    START_STATE,
    STATES,
    SpeakerModel,
    viterbi_decode,
    max_plus_product,
    line_symbol,
    marker_pattern,
)
from seismolake.operators.ordered import running_sum, with_running_aggregates
from seismolake.operators.skew import with_group_totals
from seismolake.session import Store, scratch_tables, stored

_OPENING_STATES = [index for index, (_, _, part) in enumerate(STATES) if part == "open"]


def parse_transcripts(
    pieces: DataFrame, training_passes: int = 1, section_pieces: int = 256
) -> DataFrame:
    """Parse transcripts into turns: ``conv_id``, zero-based ``turn``, ``role`` and ``content``.

    A transcript is the ``text`` of all rows sharing a ``conv_id``, ordered by the integer
    ``piece_no`` and joined with newlines. The speaker model is fitted to all transcripts with
    ``training_passes`` iterations of unsupervised Viterbi training. Only the speaker marker and
    surrounding whitespace are stripped from a turn's content.

    Rows are deduplicated, a null ``piece_no`` is treated as 0, and ties are broken by text. Rows
    with a null id form one transcript. Null texts are skipped, and a blank transcript has no turns.
    Other columns are ignored.
    """
    if section_pieces < 2:
        raise ValueError("A section must have room for two pieces")
    with scratch_tables(pieces.sparkSession) as store:
        sections = store(_build_sections(pieces, section_pieces))
        observations, model = sections.drop("lines"), SpeakerModel.prior()
        for _ in range(training_passes):
            model = _retrain_model(model, observations)
        read_steps = partial(_iter_symbol_steps, model.steps())
        decoded = store(_decode_states(observations, read_steps, section_pieces, store))
        n_new_turns = F.size(
            F.filter("states", lambda state: state.isin(_OPENING_STATES))
        )
        numbered = with_running_aggregates(
            decoded, ["transcript"], ["place"], turns=running_sum(n_new_turns)
        )
        numbered = numbered.withColumn("turns_before", F.col("turns") - n_new_turns)
        return stored(_assemble_turns(sections.join(numbered, ["transcript", "place"])))


def render_turn(role: Column | str, content: Column | str) -> Column:
    """Render a turn as ChatML, escaping delimiters in the content to prevent turn injection."""
    escaped = F.regexp_replace(content, r"<\|(im_start|im_end)\|>", "< |$1| >")
    return F.format_string("<|im_start|>%s\n%s<|im_end|>\n", role, escaped)


def _build_sections(pieces: DataFrame, section_pieces: int) -> DataFrame:
    """Return the ``lines`` and their symbols (``steps``) per ``transcript`` and ``place``."""
    # Wrap the id in a struct so that null ids still match as join keys.
    keyed_pieces = pieces.where("text IS NOT NULL").select(
        F.struct("conv_id").alias("transcript"),
        F.zeroifnull("piece_no").alias("number"),
        "text",
    )
    grouped = keyed_pieces.groupBy(
        "transcript", F.expr(f"number div {section_pieces}").alias("place")
    )
    sorted_pieces = F.sort_array(F.collect_set(F.struct("number", "text")))
    sections = grouped.agg(
        F.split(F.array_join(sorted_pieces["text"], "\n"), r"\r?\n").alias("lines")
    )
    return sections.withColumn("steps", F.transform("lines", line_symbol))


def _retrain_model(model: SpeakerModel, sections: DataFrame) -> SpeakerModel:
    """Update the prior with transition and emission counts from each section's Viterbi path."""
    states = _viterbi_path_column(
        partial(_iter_symbol_steps, model.steps()),
        F.lit(START_STATE),
        F.lit(None).cast("int"),
    )
    prev_states = F.slice(
        F.array_prepend("states", START_STATE), 1, F.size("states")
    ).alias("before")
    lines = sections.select("steps", states.alias("states")).select(
        F.inline(F.arrays_zip(prev_states, "states", "steps"))
    )
    transition_counts = np.zeros_like(model.moves)
    emission_counts = np.zeros_like(model.looks)
    for prev_state, state, symbol, count in (
        lines.groupBy(lines.columns).count().collect()
    ):
        transition_counts[prev_state, state] += count
        emission_counts[state, symbol] += count
    return SpeakerModel.prior().updated(transition_counts, emission_counts)


def _decode_states(
    nodes: DataFrame, read_steps, fan_in: int, store: Store
) -> DataFrame:
    """Decode each node's ``steps`` into ``states`` along the whole transcript's Viterbi path."""
    entry_state = F.lit(START_STATE)
    final_state = F.lit(None).cast("int")
    nodes_with_siblings = with_group_totals(
        nodes, ["transcript"], "place", "siblings > 1", siblings=F.count("*")
    )
    summary = apply_arrow_udf(
        partial(_combine_steps_batch, read_steps), "binary", "steps"
    )
    summaries = store(
        nodes_with_siblings.select("transcript", "place", summary.alias("step"))
    )
    if not summaries.isEmpty():
        parents = store(
            summaries.groupBy(
                "transcript", F.expr(f"place div {fan_in}").alias("parent")
            )
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "step"))).alias(
                    "children"
                )
            )
            .select("transcript", "parent", "children.place", "children.step")
            .toDF("transcript", "place", "children", "steps")
        )
        child_entry_states = F.slice(
            F.array_prepend("states", F.col("entry")), 1, F.size("states")
        )
        boundaries = _decode_states(parents, _deserialize_steps, fan_in, store).select(
            "transcript",
            F.inline(F.arrays_zip("children", child_entry_states, "states")),
        )
        boundaries = boundaries.toDF("transcript", "place", "entry", "last")
        nodes = nodes.join(boundaries, ["transcript", "place"], "left")
        entry_state = F.coalesce("entry", entry_state)
        final_state = F.col("last")
    decoded = nodes.withColumns(
        {
            "entry": entry_state,
            "states": _viterbi_path_column(read_steps, entry_state, final_state),
        }
    )
    return decoded.drop("steps", "last")


def _assemble_turns(sections: DataFrame) -> DataFrame:
    """Split sections at turn boundaries and merge the fragments of turns that span sections."""
    turn_starts = F.transform(
        "states", lambda state, index: F.when(state.isin(_OPENING_STATES), index)
    )
    split_points = F.concat(
        F.array(F.lit(0)), F.array_compact(turn_starts), F.array(F.size("lines"))
    )

    def build_fragment(index: Column) -> Column:
        start = F.col("cuts")[index]
        stop = F.col("cuts")[index + 1]
        text = F.array_join(F.slice("lines", start + 1, stop - start), "\n")
        stripped_text = F.regexp_replace(text, marker_pattern(), "")
        return F.struct(
            (F.col("turns_before") + index - 1).alias("turn"),
            F.when(stop > start, F.get("states", start)).alias("state"),
            F.when(index > 0, stripped_text).otherwise(text).alias("text"),
        )

    fragments = sections.withColumn("cuts", split_points).select(
        "transcript",
        "place",
        F.inline(F.transform(F.sequence(F.lit(0), F.size("cuts") - 2), build_fragment)),
    )
    role = F.lit([role for _, role, _ in STATES[:START_STATE]])[F.col("state")]
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], "\n"
    )
    return (
        fragments.where(F.col("state") < START_STATE)
        .groupBy("transcript.conv_id", "turn", role.alias("role"))
        .agg(F.btrim(text, F.lit(" \t\r\n")).alias("content"))
    )


def _viterbi_path_column(
    read_steps, entry_state: Column, final_state: Column
) -> Column:
    return apply_arrow_udf(
        partial(_viterbi_decode_batch, read_steps),
        "array<int>",
        "steps",
        entry_state,
        final_state,
    )


def _viterbi_decode_batch(read_steps, *columns: pa.Array) -> pa.Array:
    rows = zip(*(column.to_pylist() for column in columns))
    paths = [
        viterbi_decode(read_steps(steps), entry_state, final_state)
        for steps, entry_state, final_state in rows
    ]
    return pa.array(paths, pa.list_(pa.int32()))


def _combine_steps_batch(read_steps, steps: pa.Array) -> pa.Array:
    matrices = [
        max_plus_product(read_steps(node_steps)).tobytes()
        for node_steps in steps.to_pylist()
    ]
    return pa.array(matrices, pa.binary())


def _iter_symbol_steps(
    by_symbol: np.ndarray, symbols: list[int]
) -> Iterator[np.ndarray]:
    return (by_symbol[symbol] for symbol in symbols)


def _deserialize_steps(matrices: list[bytes]) -> Iterator[np.ndarray]:
    return (np.frombuffer(matrix).reshape(len(STATES), -1) for matrix in matrices)
