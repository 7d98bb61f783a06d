"""Count tokens exactly, with huge documents encoded in overlapping chunks.

A subword encoder works through a whole text at once, so its time and memory
grow with the longest document.  Here a huge text is cut into overlapping
chunks, each encoded with the character offsets of its tokens.  Two neighbours
are spliced where both have a token boundary that is proven stable.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"  # how the vocabulary writes a blank

RESULT = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def load_encoder(model: str) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The encoder, and whether a boundary before a run of blanks is stable.

    Tokens arise by merging neighbours into pieces of the vocabulary.  If no
    piece holds a blank after another character, no merge ever reaches across
    the start of a run of blanks, whatever stands on either side.
    """
    encoder = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ.get("TOKENIZER_DIR", ""), model))
    pieces = (encoder.id_to_piece(i) for i in range(encoder.vocab_size()))
    puts_blank_first = encoder.encode("a", return_type=str)[0].startswith(SPACE)
    return encoder, puts_blank_first and all(SPACE not in piece.lstrip(SPACE) for piece in pieces)


def token_starts(encoder: sentencepiece.SentencePieceProcessor, text: str, start: int,
                 end: int) -> list[int]:
    """Where each token of ``text[start:end]`` begins in ``text``.

    The encoder puts a blank before whatever it gets.  Inside the text that
    stands for the blank at ``start``, if there is one.
    """
    skip = int(start > 0 and text[start] == " ")
    begins = [start + skip + begin for begin, _ in
              encoder.encode(text[start + skip:end], return_type="offset_mapping")["offsets"]]
    return [start, *begins[1:]] if begins else [start] * skip


def spliced_length(encoder: sentencepiece.SentencePieceProcessor, text: str, chunk: int,
                   overlap: int) -> int:
    """The number of tokens of ``text``, encoded ``chunk`` characters at a time.

    The overlap is doubled until it holds a stable boundary of both chunks.  A
    text without any, such as one endless word, ends up in a single chunk.
    """
    done, start, end = 0, 0, min(chunk, len(text))
    left = token_starts(encoder, text, start, end)
    while end < len(text):
        width = overlap
        while True:
            begin = max(start, end - width)
            new_end = min(max(begin, end - overlap) + chunk, len(text))
            right = token_starts(encoder, text, begin, new_end)
            shared = set(left).intersection(right)
            stable = [b for b in shared if b > begin and text[b] == " " and text[b - 1] != " "]
            if stable:
                cut = max(stable)
                done += sum(b < cut for b in left)
                left = [b for b in right if b >= cut]
                start = cut
                break
            if begin == start:  # nothing to splice at: read on from the last sure boundary
                left = right
                break
            width *= 2
        end = new_end
    return done + len(left)


def count_tokens(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096, chunk_chars: int = 50_000, overlap_chars: int = 500) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``model`` is a sentencepiece model file; a relative path starts in the
    folder that ``TOKENIZER_DIR`` names where the tasks run.  Counts are those
    of encoding the whole text, without begin or end tokens.  Null and empty
    texts have none; repeated rows are counted each for itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stable = load_encoder(model)
        for batch in batches:
            lengths = []
            for at in range(0, batch.num_rows, 64):  # token lists of few texts at once
                texts = [text or "" for text in batch.column(1).slice(at, 64).to_pylist()]
                whole = [i for i, text in enumerate(texts) if len(text) <= chunk_chars or not stable]
                counts = dict(zip(whole, map(len, encoder.encode([texts[i] for i in whole], return_type="numpy",
                                                                   num_threads=1))))
                lengths += [counts[i] if i in counts
                            else spliced_length(encoder, text, chunk_chars, overlap_chars)
                            for i, text in enumerate(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(lengths, pa.int64()),
                 pa.array([n > limit for n in lengths], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")
                       ).mapInArrow(count, RESULT)
