import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.llm.word_codes import (
    BEGIN_CODE,
    iter_token_blocks,
    encode_texts,
    pack,
    build_vocabulary,
    unpack,
)
from stridelake.llm.words import Words
from tests.llm.corpus import make_documents_df


@pytest.mark.parametrize(
    "values",
    [[], [0], [255, 256, 2**16, 2**24 - 2, 2**24 - 1, 2**24, 2**32 + 5, 2**64 - 1, 7]],
)
def test_pack_unpack_round_trip(values):
    unpacked = unpack(pack(np.array(values, np.uint64)))
    assert unpacked.at().tolist() == values
    assert unpacked.at(np.arange(len(values))[::-2]).tolist() == values[::-2]


@pytest.mark.parametrize(("most", "ranked"), [(0, 0), (2, 1), (3, 3)])
def test_word_hashes_round_trip_for_any_vocabulary_size(spark, most, ranked):
    keys = Words([b"ka lo mi"]).hashes.view(np.int64).tolist()
    vocabulary = build_vocabulary(
        spark.createDataFrame(zip(keys, (9, 1, 1)), "key bigint, count bigint"), most
    )
    assert len(vocabulary.ranked.value) == 2 + ranked
    texts = ["KA lo zu", None, "mi é unquestionably", "", "KA lo zu"]
    encoded = encode_texts(
        make_documents_df(spark, enumerate(texts)).coalesce(1),
        vocabulary,
        2,
        F.col("doc_id"),
    ).toArrow()
    ((owners, bounds, codes),) = iter_token_blocks(encoded.to_batches())
    assert len(owners) == 3 and set(codes.at(bounds[:-1]).tolist()) == {BEGIN_CODE}
    hashes_by_owner = dict(
        zip(owners.tolist(), np.split(vocabulary.hashes(codes.at()), bounds[1:-1]))
    )
    actual = {
        row["doc_id"]: hashes_by_owner[row["owner"]].tolist()
        for row in encoded.to_pylist()
    }
    assert actual == {
        doc_id: Words([(text or "").encode()]).tokens(2)[0].tolist()
        for doc_id, text in enumerate(texts)
    }
