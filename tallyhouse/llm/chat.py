"""Format conversations as token ids with a loss mask, applying the chat template at the token level.

A turn consists of: start marker, role, newline, text, end marker, newline. Role and text are tokenized
separately and the markers are inserted as reserved ids, so text cannot inject a turn and no token crosses a
mask boundary. Special tokens in the text are also escaped, which keeps the decoded form unambiguous.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.frames import text_or_empty
from tallyhouse.llm.spans import prefix_sums, concat_ranges
from tallyhouse.llm.tokenizer import JsonTokenizer
from tallyhouse.llm.workers import chunk_slices, prepare_workers
from tallyhouse.plans.frames import semi_join, anti_join
from tallyhouse.plans.ordered import with_running_sums
from tallyhouse.plans.scratch import materialize_with_metric

# Estimated overhead per turn in bytes, excluding its role and text.
TURN_BYTES = 32

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template whose markers use the first two ids after the vocabulary.

    The tokenizer should be lossless, such as byte-level BPE. If `learn_end` is set, the loss mask also
    includes the end marker of each turn whose role is in `learned_roles`.
    """

    tokenizer: JsonTokenizer
    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False

    @property
    def start_id(self) -> int:
        return self.tokenizer.size

    @property
    def end_id(self) -> int:
        return self.tokenizer.size + 1

    @cached_property
    def _control_heads(self) -> str:
        """Regex matching the first character of a special token, allowing any number of backslashes after it."""
        added_tokens = self.tokenizer.library.get_added_tokens_decoder().values()
        special_tokens = [
            self.start,
            self.end,
            *(token.content for token in added_tokens if token.special),
        ]
        return "|".join(
            rf"{re.escape(special[0])}(?=\\*{re.escape(special[1:])})"
            for special in special_tokens
        )

    def escape(self, text: str) -> str:
        r"""Insert a backslash into each special token, as in `<\|im_end|>`. Already escaped tokens get one more."""
        return re.sub(self._control_heads, r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"({self._control_heads})\\", r"\1", text)

    def assemble(
        self, roles: list[str], texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids, loss mask and turn offsets for a sequence of turns."""
        # Percent-encoding leaves ordinary roles unchanged and escapes newlines and markers in the others.
        segments = [
            *(f"{quote(role)}\n" for role in roles),
            *map(self.escape, texts),
            "\n",
        ]
        encoded, pool_offsets = self.tokenizer.encode(
            pa.array(segments, pa.large_string())
        )
        token_pool = np.append(
            encoded.astype(np.int32), np.array([self.start_id, self.end_id], np.int32)
        )
        pool_offsets = np.append(pool_offsets, [len(token_pool) - 1, len(token_pool)])

        header_idx = np.arange(len(roles))
        newline_idx, start_idx, end_idx = 2 * len(roles) + np.arange(3)
        layout = np.column_stack(
            np.broadcast_arrays(
                start_idx, header_idx, len(roles) + header_idx, end_idx, newline_idx
            )
        )
        lengths = np.diff(pool_offsets)[layout.ravel()]
        ids = token_pool[concat_ranges(pool_offsets[layout.ravel()], lengths)]
        offsets = prefix_sums(lengths)

        _, _, text_offsets, end_offsets, newline_offsets = (
            offsets[:-1].reshape(layout.shape).T
        )
        is_trainable = np.array([role in self.learned_roles for role in roles], bool)
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[text_offsets[is_trainable]] += 1
        mask_deltas[
            (newline_offsets if self.learn_end else end_offsets)[is_trainable]
        ] -= 1
        return (
            ids,
            np.cumsum(mask_deltas, dtype=np.int8) > 0,
            offsets[:: layout.shape[1]],
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including the markers and preserving escapes."""
        markers = {self.start_id: self.start, self.end_id: self.end}
        prefix, *marker_spans = (
            span.tolist()
            for span in np.split(ids, np.flatnonzero(ids >= self.start_id))
        )
        decode = self.tokenizer.library.decode
        return decode(prefix) + "".join(
            markers[span[0]] + decode(span[1:]) for span in marker_spans
        )

    def turns(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into (role, original text) pairs."""
        bodies = (
            turn.removesuffix(f"{self.end}\n").split("\n", 1)
            for turn in rendered.split(self.start)[1:]
        )
        return [(unquote(role), self.unescape(text)) for role, text in bodies]

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the original text of the tokens selected by the loss mask."""
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(
            self.unescape(self.render(ids[start:end])) for start, end in spans
        )


def _with_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add `part`, which is null except in conversations that exceed `part_bytes`. Only those are sorted."""
    sizes = turns.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized, num_oversized = materialize_with_metric(
        sizes.where(F.col("size") > part_bytes)
    )
    unsplit = anti_join(turns, oversized, "conversation").withColumn(
        "part", F.lit(None).cast("bigint")
    )
    if num_oversized == 0:
        return unsplit
    cumulative = with_running_sums(
        semi_join(turns, oversized, "conversation"),
        ["conversation"],
        ["turn"],
        part=F.col("size"),
    )
    byte_offset = F.col("part") - F.col("size")
    return unsplit.unionByName(
        cumulative.withColumn(
            "part", F.call_function("div", byte_offset, F.lit(part_bytes))
        )
    )


def format_chats(
    df: DataFrame, template: ChatTemplate, part_bytes: int = 2**20
) -> DataFrame:
    """Tokenize (conv_id, turn, role, text) rows into (conv_id, part, input_ids, loss_mask), in `turn` order.

    Each conversation becomes one row with a null `part`. Conversations larger than `part_bytes` are split at
    turn boundaries into rows with ascending `part`, so that no task has to hold all of one. A null role or text
    is treated as empty. Null turns sort last, and rows with duplicate turns are all kept, ordered by role and
    text. Rows with a null `conv_id` form one conversation. Empty input gives empty output. Other columns are
    ignored.
    """
    prepare_workers(df.sparkSession)
    template_bc = df.sparkSession.sparkContext.broadcast(template)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["size"].to_numpy())
        ):
            flat_turns = chunk["turns"].flatten()
            ids, mask, turn_offsets = template_bc.value.assemble(
                flat_turns.field("role").to_pylist(),
                flat_turns.field("text").to_pylist(),
            )
            row_offsets = turn_offsets[
                prefix_sums(chunk["turns"].value_lengths().to_numpy())
            ]
            list_arrays = [
                pa.ListArray.from_arrays(row_offsets, values) for values in (ids, mask)
            ]
            yield pa.record_batch(
                [chunk["conv_id"], chunk["part"], *list_arrays],
                schema=_FORMATTED_SCHEMA,
            )

    role = text_or_empty("role").alias("role")
    text = text_or_empty("text").alias("text")
    turns = df.select(
        F.struct(F.col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
            "turn"
        ),
        (F.octet_length(role) + F.octet_length(text) + TURN_BYTES).alias("size"),
    )
    return (
        _with_parts(turns, part_bytes)
        .groupBy(F.col("conversation.id").alias("conv_id"), "part")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.sum("size").alias("size"),
        )
        .mapInArrow(tokenize_batches, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def _compute_chat_digest(template: ChatTemplate, parts: Iterator[tuple]) -> dict:
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_tokens"], 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for _, *list_scalars in parts:
        ids, mask = (
            scalar.values.to_numpy(zero_copy_only=False) for scalar in list_scalars
        )
        rendered = template.render(ids)
        loss_text = template.learned_text(ids, mask)
        turns = template.turns(rendered)
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        for name, sequence in zip(counts, (turns, loss_text, rendered, ids)):
            counts[name] += len(sequence)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def chat_digests(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode formatted conversations and return one digest row each, for auditing an export against its source.

    `turns_sha256` covers the role, newline, text and newline of every turn; `loss_sha256` and `loss_chars` cover
    the text selected by the loss mask. Hashing is sequential, so the parts of a conversation are streamed in order.
    """
    prepare_workers(formatted.sparkSession)
    template_bc = formatted.sparkSession.sparkContext.broadcast(template)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for b in batches
            for row in zip(b["conv_id"].to_pylist(), b["input_ids"], b["loss_mask"])
        )
        buffer = []
        for conv_id, conv_parts in groupby(parts, itemgetter(0)):
            buffer.append(
                {"conv_id": conv_id}
                | _compute_chat_digest(template_bc.value, conv_parts)
            )
            if len(buffer) == 1024:
                yield pa.RecordBatch.from_pylist(buffer, _DIGEST_SCHEMA)
                buffer.clear()
        yield pa.RecordBatch.from_pylist(buffer, _DIGEST_SCHEMA)

    unsplit = formatted.where(F.isnull("part"))
    multipart = (
        formatted.where(F.isnotnull("part"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit.unionByName(multipart).mapInArrow(
        compute_digests, from_arrow_schema(_DIGEST_SCHEMA)
    )
