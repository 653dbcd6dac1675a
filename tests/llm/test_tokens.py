"""Token files, packing and counts against the tokenizers library itself."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm.encoding import ByteLevelEncoder, tokenizer_file
from salesmart.llm.packing import pack_documents, place_by_squares
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.token_files import TokenFile, read_token_files, write_token_files

BYTES = tokenizer_file("byte_bpe_50k.json")
WORDS = tokenizer_file("word_bpe_49k.json")


def library_ids(path: str, texts: list) -> list[list[int]]:
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in encoded]


@pytest.mark.parametrize("max_words", [20, 1_000_000])
def test_encoder_gives_the_librarys_ids(texts, max_words):
    odd = ["a  b", "a \n b", "\n\n a", "x  y", "x  y", "  ", " a\x1c b", "it's ' s", "! !", "<|endoftext|><|endoftext|> "]
    asked = [t for t in texts.values() if t is not None] + odd
    got = ByteLevelEncoder(BYTES, max_words).encode(asked)
    assert [g.tolist() for g in got] == library_ids(BYTES, asked)


def test_encoder_hands_the_tokenizer_little_text_at_once():
    encoder, sizes = ByteLevelEncoder(BYTES), []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(sum(map(len, texts)))
            return library.encode_batch_fast(texts, **options)

    library, encoder._tokenizer = encoder._tokenizer, Watched()
    text = "".join(f" word{i}" for i in range(50_000))
    assert encoder.encode([text])[0].tolist() == library_ids(BYTES, [text])[0]
    assert max(sizes) < 100_000


def test_token_files_round_trip(spark, documents, texts, tmp_path):
    folder = f"file://{tmp_path}"
    files = write_token_files(documents, folder, BYTES, end_id=2, sequence_length=64)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, folder, files).collect()}
    start = 0
    for doc_id, ids in zip(sorted(texts), library_ids(BYTES, [texts[i] for i in sorted(texts)])):
        assert got.pop(doc_id) == (start, ids + [2])
        start += len(ids) + 1
    assert not got


def test_sequences_have_one_length_and_mask_the_padding(documents, tmp_path):
    folder = f"file://{tmp_path}"
    for row in write_token_files(documents, folder, BYTES, end_id=2, sequence_length=64).collect():
        file = TokenFile(folder, row.path)
        n = -(-row.n_tokens // 64)
        sequences = [file.sequence(k) for k in range(n)]
        assert all(len(ids) == len(mask) == 64 for ids, mask in sequences)
        assert sum(mask.sum() for _, mask in sequences) == row.n_tokens
        flat = np.concatenate([ids for ids, _ in sequences])
        assert (flat[3 : row.n_tokens] == file.ids(3, row.n_tokens)).all()


def test_token_files_of_no_documents_and_repeated_rows(spark, no_documents, with_repeats, tmp_path):
    folder = f"file://{tmp_path}/none"
    assert read_token_files(spark, folder, write_token_files(no_documents, folder, BYTES, 2)).count() == 0
    folder = f"file://{tmp_path}/repeats"
    rows = read_token_files(spark, folder, write_token_files(with_repeats, folder, BYTES, 2)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 1, 1, 2, 2]
    assert rows[2].ids == rows[3].ids


def test_counts_match_the_library(documents, texts):
    expected = {i: (len((t or "").encode()), len(ids)) for (i, t), ids in zip(texts.items(), library_ids(WORDS, list(texts.values())))}
    for share in (1e-9, 0.01, 1.0):  # all words common, some, none
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents, WORDS, share).collect()} == expected


def test_counts_of_no_documents_and_repeated_ids(no_documents, with_repeats, texts):
    assert count_tokens(no_documents, WORDS).count() == 0
    got = {r.doc_id: r.n_tokens for r in count_tokens(with_repeats, WORDS).collect()}
    one, two, three, four = (len(x) for x in library_ids(WORDS, [texts[i] for i in (1, 2, 3, 4)]))
    assert got == {1: 2 * one, 2: two + three, None: four}


def test_packing_cuts_and_places_every_token(documents, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    rows = pack_documents(documents, BYTES, end_id=0, capacity=256).collect()
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, ids in zip(texts, library_ids(BYTES, list(texts.values()))):
        ids, at = np.array(ids + [0], "<u4"), 0
        for number, r in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (number, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            assert number == 0 or r.length == 256
            at += r.length
        assert at == len(ids) and len(pieces[doc_id]) == -(-len(ids) // 256)
    for placed in sequences.values():
        at = 0
        for r in sorted(placed, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 256 + 1


def test_packing_of_no_documents_and_repeated_rows(no_documents, with_repeats):
    assert pack_documents(no_documents, BYTES, 0).count() == 0
    assert pack_documents(with_repeats, BYTES, 0).count() == 6


def test_pieces_go_where_the_sum_of_squares_grows_least():
    # Two sequences with 4 left, none with 1: a piece of 3 joins one of them; a piece of 6 fits neither.
    sequence, offset, n = place_by_squares(np.array([6, 6, 3, 6]), 10)
    assert sequence.tolist() == [0, 1, 1, 2] and offset.tolist() == [0, 0, 6, 0] and n == 3
