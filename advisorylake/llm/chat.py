"""Chat formatting with loss masks aligned to token offsets.

A conversation is rendered as one text. The turn marks are tokens of their own,
so token borders fall on turn borders, and conversations in a row have the same
tokens as each by itself. Many are encoded together, so that a word they share
is encoded once. The sorted spans of assistant texts are met with the token
spans by binary search.

Each turn reads ``<turn>role<turn:text>text</turn>``. Inside texts and roles, a
string that starts like a mark (or is a control string of the tokenizer) gets
a backslash after its ``<``, or one more if it has some; reading takes it away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advisorylake.llm.common import groups_by_size, load_tokenizer, map_batches, read_file, slices_by_size
from advisorylake.llm.token_counts import cut_at_spaces

TURN, TEXT, END = "<turn>", "<turn:text>", "</turn>"
TO_ESCAPE = re.compile(r"<(\\*)(?=/?turn|\|endoftext\|>)")
ESCAPED = re.compile(r"<\\(\\*)(?=/?turn|\|endoftext\|>)")
MARKED = re.compile(f"{TURN}(.*?){TEXT}(.*?){END}", re.DOTALL)
LEARNED_ROLE = "assistant"
TEXT_BYTES = 1 << 21
ENCODED_CHARS = 1 << 18

FORMATTED = ("conv_id long, formatted string, token_ids array<int>, token_starts array<int>, "
             "token_ends array<int>, loss_mask array<boolean>")


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation and the start and end of each text to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``render`` put in."""
    return [(unescape(role), unescape(text)) for role, text in MARKED.findall(formatted)]


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """True for each token whose characters lie in one of the sorted, disjoint ``spans``."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    at = np.searchsorted(spans[:, 0], starts, side="right") - 1
    return (at >= 0) & (ends <= spans[np.maximum(at, 0), 1]) & (ends > starts)


def masked_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The unescaped texts under the mask, one for each run of tokens without a gap."""
    starts, ends = starts[mask], ends[mask]
    if not len(starts):
        return []
    # A character of several tokens has its span in each of them.
    cut = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return [unescape(formatted[a:b]) for a, b in zip(starts[np.r_[0, cut]], ends[np.r_[cut - 1, len(ends) - 1]])]


@lru_cache(maxsize=2)
def chat_tokenizer(model: bytes):
    """The tokenizer with the turn marks as added tokens and offsets that keep spaces."""
    from tokenizers import AddedToken
    from tokenizers.processors import ByteLevel

    tokenizer = load_tokenizer(model)
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
    return tokenizer


def gaps(sizes: np.ndarray) -> np.ndarray:
    """Where the space before each piece stands in the text that joins pieces of these sizes; -1 for the first."""
    return np.cumsum(sizes + 1) - sizes - 2


def encode_pieces(tokenizer, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, starts and ends of the tokens of ``text``, with each distinct piece between its spaces encoded once.

    ``text`` is one or more rendered conversations. It begins with a turn mark, which never follows a space, so its
    first piece is the only one without a space before it, also among the distinct pieces.
    """
    coded = cut_at_spaces(pa.array([text])).flatten().dictionary_encode()
    ids, offsets, at = [], [], 0
    for group in groups_by_size(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), ENCODED_CHARS):
        joined = " " * (at > 0) + " ".join(group)
        encoded = tokenizer.encode(joined, add_special_tokens=False)
        ids.append(np.array(encoded.ids, np.int32))
        offsets.append(at + np.fromiter(chain.from_iterable(encoded.offsets), np.int64).reshape(-1, 2))
        at += len(joined)
    ids, (starts, ends) = np.concatenate(ids), np.concatenate(offsets).T

    sizes, piece = pc.utf8_length(coded.dictionary).to_numpy().astype(np.int64), coded.indices.to_numpy()
    borders = np.r_[np.searchsorted(starts, gaps(sizes)), len(ids)]
    tokens = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(np.arange(len(ids)))).take(coded.indices)
    moved = np.repeat(gaps(sizes[piece]) - gaps(sizes)[piece], tokens.value_lengths())
    token = tokens.flatten().to_numpy()
    return ids[token], starts[token] + moved, ends[token] + moved


def encode_conversations(tokenizer, conversations: list[list[tuple[str, str]]]) -> list[pa.Array]:
    """Formatted text, token ids, starts, ends and loss mask of each conversation."""
    rendered = [render(c) for c in conversations]
    texts = [text for text, _ in rendered]
    begin = np.cumsum([0, *map(len, texts)])
    ids, starts, ends = encode_pieces(tokenizer, "".join(texts))
    mask = mask_tokens(starts, ends, np.concatenate([spans + at for (_, spans), at in zip(rendered, begin)]))
    borders = np.searchsorted(starts, begin)
    before = np.repeat(begin[:-1], np.diff(borders))
    values = [*(pa.array(v, pa.int32()) for v in (ids, starts - before, ends - before)), pa.array(mask)]
    return [pa.array(texts, pa.string()), *(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), v) for v in values)]


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conversation: its formatted text, tokens with offsets, and loss mask.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library.
    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows
    are ordered by turn, then role and text, nulls first; repeated rows stay. A
    null role or text is empty. Null conversation ids form one conversation.
    A conversation becomes one row, so its turns meet in one task.
    """
    model = read_file(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = chat_tokenizer(model)
        for batch in filter(len, batches):
            turns = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(turns.flatten().field("text")), 0)
            ends = np.cumsum(sizes)[np.cumsum(turns.value_lengths()) - 1]
            for part in slices_by_size(batch, ends, TEXT_BYTES):
                conversations = [[(t["role"] or "", t["text"] or "") for t in c] for c in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *encode_conversations(tokens, conversations)],
                    ["conv_id", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"],
                )

    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return map_batches(whole, encode, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what a trainer reads from formatted conversations: all turns, and the text it learns."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py()
                starts, ends, mask = (batch.column(k)[i].values.to_numpy(zero_copy_only=False) for k in (2, 3, 4))
                turns, learned = read_turns(text), "".join(masked_texts(text, starts, ends, mask))
                rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned), len(text)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    rows = formatted.select("conv_id", "formatted", "token_starts", "token_ends", "loss_mask")
    return map_batches(
        rows, digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
