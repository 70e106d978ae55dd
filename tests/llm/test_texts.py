import pyarrow as pa

from tillwise.llm.texts import TokenizedTexts, get_bytes_and_offsets, iter_chunks


def test_tokenization_ignores_case_and_punctuation_across_scripts():
    tokenized = TokenizedTexts(
        pa.array(["Été, ÉTÉ “été”", None, "", "नमस्ते x1", "漢字ab"])
    )
    text = tokenized.characters.tobytes().decode("utf-32-le")
    tokens = [text[start:end] for start, end in zip(tokenized.starts, tokenized.ends)]
    assert tokens == ["Été", "ÉTÉ", "été", "नमस्ते", "x1", "漢", "字", "ab"]
    assert tokenized.bounds.tolist() == [0, 3, 3, 3, 5, 8]
    assert len(set(tokenized.hashes())) == 6


def test_token_hashes_are_position_independent():
    tokenized = TokenizedTexts(pa.array(["stem " * 70_000, "stemmed"]))
    token_hashes = tokenized.hashes()
    stem_hashes = tokenized.stem_hashes([4])[0]
    assert len(set(token_hashes)) == 2
    assert set(stem_hashes) == {token_hashes[0]}


def test_chunks_and_byte_offsets_handle_sliced_arrays_and_nulls():
    texts = pa.array(["skipped", "a" * 300_000, None, "é", "b" * 300_000])[1:]
    assert [(chunk.start, chunk.stop) for chunk in iter_chunks(texts)] == [
        (0, 3),
        (3, 4),
    ]
    data, offsets = get_bytes_and_offsets(texts[1:3])
    assert (data.tobytes(), offsets.tolist()) == ("é".encode(), [0, 0, 2])
