"""Conversations as one formatted text with token ids and a mask for the loss.

A turn is written as ``<|im_start|>ROLE<|im_sep|>TEXT<|im_end|>``.  Inside
roles and texts, ``<|`` gets a ``%`` between its characters (and every
``<%...%|`` one more), so texts never hold a control string and the original
comes back exactly.  A conversation is encoded once as a whole; the mask comes
from intersecting the sorted spans of assistant texts with the token offsets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
FORMATTED_SCHEMA = ("conv_id long, formatted string, ids array<int>, token_starts array<int>, "
                    "token_ends array<int>, loss_mask array<boolean>")
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")
#: Conversations encoded together.
_TOGETHER = 64


def escape(text: str) -> str:
    return re.sub(r"<(%*)\|", r"<%\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<%(%*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        parts += (head, body, END)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, text = turn.removeprefix(START).split(SEPARATOR)
        turns.append((unescape(role), unescape(text)))
    return turns


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the sorted spans, by binary search."""
    if not spans:
        return np.zeros(len(starts), bool)
    begins, stops = np.array(spans).T
    at = np.searchsorted(begins, starts, "right") - 1
    return (at >= 0) & (starts < stops[at]) & (ends <= stops[at])


def masked_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The text under each run of masked tokens, unescaped."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [unescape(formatted[starts[a]:ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


@lru_cache(maxsize=2)
def _chat_tokenizer(path: str):
    """The tokenizer with the control strings as tokens of their own after its vocabulary."""
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (START, SEPARATOR, END)])
    return tokenizer


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """One formatted row per conversation of ``conversations`` (conv_id, turn, role, text).

    Turns are ordered by turn, then role and text, nulls first; repeated rows
    are repeated turns.  A null role or text is empty, a null conv_id is a
    conversation of its own, and other columns are ignored.  A conversation is
    a single training text, so its turns meet in one row; ``tokenizer`` is the
    file of a byte-level tokenizer.
    """
    turns = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long"), "role", "text"))).alias("turns")
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(at, _TOGETHER)
                rendered = [render([(t["role"] or "", t["text"] or "") for t in turns])
                            for turns in part["turns"].to_pylist()]
                columns = [[], [], [], []]
                encoded = _chat_tokenizer(tokenizer).encode_batch([text for text, _ in rendered],
                                                                  add_special_tokens=False)
                for (_, spans), e in zip(rendered, encoded, strict=True):
                    starts, ends = np.array(e.offsets, np.int32).reshape(-1, 2).T
                    for column, values in zip(columns, (np.array(e.ids, np.int32), starts, ends,
                                                        mask_tokens(starts, ends, spans)), strict=True):
                        column.append(values)
                yield pa.RecordBatch.from_arrays(
                    [part["conv_id"], pa.array([text for text, _ in rendered], pa.string()),
                     *(pa.array(c, pa.list_(k)) for c, k in zip(columns, [pa.int32()] * 3 + [pa.bool_()], strict=True))],
                    ["conv_id", "formatted", "ids", "token_starts", "token_ends", "loss_mask"])

    return grouped.mapInArrow(work, FORMATTED_SCHEMA)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns and the text under the mask.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` the masked texts one after another, of ``loss_chars`` characters.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                text = batch["formatted"][k].as_py()
                starts, ends, mask = (batch[c][k].values.to_numpy(zero_copy_only=False)
                                      for c in ("token_starts", "token_ends", "loss_mask"))
                turns = parse(text)
                loss = "".join(masked_texts(text, starts, ends, mask))
                rows.append((batch["conv_id"][k].as_py(), len(turns),
                             hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return formatted.mapInArrow(work, DIGEST_SCHEMA)
