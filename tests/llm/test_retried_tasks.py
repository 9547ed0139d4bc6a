"""Check that operator results are unchanged when tasks fail midway and are retried."""

import pytest

from remitscope.llm.line_dedup import drop_common_lines
from remitscope.llm.near_dedup import group_near_duplicates
from remitscope.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import documents, prose, sorted_rows
from tests.test_task_failures import with_task_failures


@pytest.mark.parametrize(
    "operator", [drop_common_lines, group_near_duplicates, remove_repeated_passages]
)
def test_task_retries_do_not_change_results(spark, operator):
    docs = documents(
        spark, ((n, f"{prose(n % 7, 90)}\n{prose(n, 3)}") for n in range(40))
    )
    assert sorted_rows(operator(with_task_failures(docs))) == sorted_rows(
        operator(docs)
    )
