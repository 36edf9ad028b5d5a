import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from readloom.llm.tokenizing import TextEncoder

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\u0301",
    "'",
    "s",
    "Σ",
    "The",
    "1",
    ".",
    "#",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=3)), max_size=30
).map("".join)
NO_SPLIT_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
TOKENIZER_CONFIGS = {
    "drops white space": ("word_bpe_49k.json", {}),
    "keeps white space": ("byte_bpe_50k.json", {}),
    "does not split": ("byte_bpe_50k.json", {"pre_tokenizer": NO_SPLIT_PRE_TOKENIZER}),
    "marks the start": (
        "byte_bpe_50k.json",
        {"normalizer": {"type": "Prepend", "prepend": "_"}},
    ),
}


@pytest.fixture(scope="module", params=TOKENIZER_CONFIGS)
def encoders(request):
    file_name, overrides = TOKENIZER_CONFIGS[request.param]
    tokenizer_json = json.dumps(
        json.loads(Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes())
        | overrides
    )
    return TextEncoder(tokenizer_json.encode()), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
