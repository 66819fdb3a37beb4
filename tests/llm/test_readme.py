import re
from importlib.resources import files

from halfstar.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.made_up_corpus import (
    make_corpus_df,
    documents,
    make_edge_case_conversations,
    prose,
)


def test_readme_example_runs(spark):
    readme = files("halfstar.llm").joinpath("README.md").read_text(encoding="utf-8")
    namespace = {
        "docs": make_corpus_df(spark, "documents", documents(map(prose, range(9)))),
        "turns": make_corpus_df(spark, "conversations", make_edge_case_conversations()),
        "tokenizer_path": resolve_tokenizer_path(PACKING_TOKENIZER),
    }
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    sequences = namespace["sequences"].collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(9)
    )
