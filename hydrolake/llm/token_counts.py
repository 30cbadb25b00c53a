"""Count tokens by encoding distinct pre-tokens, without materializing per-document token ids."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.batches import (
    to_binary_array,
    flatten_binary,
    offsets_to_parent_indices,
    iter_text_chunks,
    to_utf8,
)
from hydrolake.sources.storage import stored

_SPACE_SYMBOL = "▁"
_SPLIT_BYTES = 8 * 2**20
_ENTRY_OVERHEAD_BYTES = 12
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model whose pieces never cross pre-token boundaries.

    A pre-token is a line feed, or a run of spaces plus the non-space characters that follow it.
    """

    proto: bytes
    prefix: str

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a `.model` file. Raise `ValueError` if pre-tokenization would change its counts."""
        proto = Path(path).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        prefix = " " if processor.normalize("a").startswith(_SPACE_SYMBOL) else ""
        probe = " A  ﬁ\n\té "
        preserves_text = processor.normalize(probe) == (prefix + probe).replace(
            " ", _SPACE_SYMBOL
        )
        has_byte_fallback = processor.is_byte(processor.piece_to_id("<0x0A>"))
        pieces = processor.id_to_piece(list(range(len(processor))))
        spans_words = any(
            "\n" in p or _SPACE_SYMBOL in p.lstrip(_SPACE_SYMBOL) for p in pieces
        )
        if spans_words or not (preserves_text and has_byte_fallback):
            raise ValueError(
                f"{path} needs byte fallback, no normalisation and pieces in words"
            )
        return cls(proto, prefix)

    def piece_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append a `pieces` column with the piece count of each `pre_token`."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.proto)
        # Prepend a line feed so the pre-token does not get the start-of-text dummy prefix.
        prefix_length = len(processor.encode("\n"))
        for batch in batches:
            lines = [b"\n" + pre_token for pre_token in batch["pre_token"].to_pylist()]
            counts = np.fromiter(
                map(len, processor.encode(lines, num_threads=1)), np.int64
            )
            yield batch.append_column("pieces", pa.array(counts - prefix_length))


def count_tokens(
    documents: DataFrame, model: PieceModel, max_broadcast_bytes: int = 16 * 2**20
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, matching a full encoding of its `text`.

    Each distinct pre-token in the corpus is encoded once. The most frequent ones, up to
    `max_broadcast_bytes`, are joined map-side to the per-document frequencies. Only rare
    pre-tokens reach the shuffle join, so it has no hot keys.

    No BOS or EOS token is added, and null text is treated as empty. Rows with a null or duplicate
    `doc_id` each get their own counts. Other columns are ignored.
    """
    normalized_text = F.replace(
        F.nullif("text", F.lit("")), F.lit(_SPACE_SYMBOL), F.lit(" ")
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        to_utf8(F.concat(F.lit(model.prefix), normalized_text)),
    )
    vocabulary = stored(_build_vocabulary(texts, model), "pre-tokens")
    frequencies = texts.mapInArrow(
        partial(
            _join_frequent, _collect_most_frequent(vocabulary, max_broadcast_bytes)
        ),
        "doc_id long, version int, n_bytes long, tokens long, pre_token binary, frequency long",
    )
    token_count = F.col("tokens") + F.col("frequency") * F.zeroifnull("pieces")
    totals = (
        frequencies.join(vocabulary.select("pre_token", "pieces"), "pre_token", "left")
        .groupBy("doc_id", "version")
        .agg(
            F.count("n_bytes").cast("int").alias("copies"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum(token_count).alias("tokens"),
        )
    )
    tokens_per_copy = F.array_repeat(F.expr("tokens div copies"), F.col("copies"))
    return totals.select(
        "doc_id", "n_bytes", F.explode(tokens_per_copy).alias("n_tokens")
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and the offsets that delimit each text within it."""
    data, offsets = flatten_binary(texts)
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_line_feed[1:] | is_line_feed[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _build_vocabulary(texts: DataFrame, model: PieceModel) -> DataFrame:
    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                _pre_tokenize(chunk["text"])[0]
                for chunk in iter_text_chunks([batch], _SPLIT_BYTES)
            ]
            counts = pc.value_counts(pa.chunked_array(parts, pa.binary()))
            yield pa.record_batch(counts.flatten(), ["pre_token", "frequency"])

    return (
        texts.select("text")
        .mapInArrow(count_pre_tokens, "pre_token binary, frequency long")
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(model.piece_counts, "pre_token binary, frequency long, pieces long")
    )


def _collect_most_frequent(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent pre-tokens, in whole frequency bands, up to `max_bytes`."""
    band = F.floor(F.log2("frequency") * _BANDS_PER_DOUBLING)
    band_sizes = vocabulary.groupBy(band).agg(
        F.sum(F.length("pre_token") + _ENTRY_OVERHEAD_BYTES)
    )
    is_frequent, total_bytes = F.lit(False), 0
    for band_index, band_bytes in sorted(band_sizes.collect(), reverse=True):
        total_bytes += band_bytes
        if total_bytes <= max_bytes:
            is_frequent = band >= band_index
    return (
        vocabulary.filter(is_frequent)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _join_frequent(
    frequent: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each text, emit a token subtotal for frequent pre-tokens and a row per rare pre-token."""
    for chunk in iter_text_chunks(batches, _SPLIT_BYTES):
        pre_tokens, offsets = _pre_tokenize(chunk["text"])
        encoded = pc.dictionary_encode(pre_tokens)
        lookup_indices = pc.index_in(encoded.dictionary, frequent["pre_token"])
        piece_counts = frequent["pieces"].take(lookup_indices).fill_null(0).to_numpy()
        packed_keys = (
            offsets_to_parent_indices(offsets) << 32 | encoded.indices.to_numpy()
        )
        packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
        rows = packed_keys >> 32
        codes = packed_keys & 0xFFFFFFFF

        keys = chunk.select(["doc_id", "version"])
        subtotals = np.bincount(
            rows, frequencies * piece_counts[codes], len(chunk)
        ).astype(np.int64)
        # Zero-frequency rows can use any join key, so use the document id to avoid skew.
        dummy_keys = chunk["doc_id"].cast(pa.string()).cast(pa.binary())
        yield _build_frequency_batch(
            keys, chunk["n_bytes"], subtotals, dummy_keys, np.zeros_like(subtotals)
        )

        rare_indices = np.flatnonzero(piece_counts[codes] == 0)
        yield _build_frequency_batch(
            keys.take(rows[rare_indices]),
            pa.nulls(len(rare_indices), pa.int64()),
            np.zeros_like(rare_indices),
            encoded.dictionary.take(codes[rare_indices]),
            frequencies[rare_indices],
        )


def _build_frequency_batch(
    keys: pa.RecordBatch, *values: pa.Array | np.ndarray
) -> pa.RecordBatch:
    names = [*keys.schema.names, "n_bytes", "tokens", "pre_token", "frequency"]
    return pa.record_batch([*keys.columns, *values], names)
