"""Who is connected with whom: parts of a graph, and authors who answer each other."""

# Every row built in this module is made up for the tests.
from quarry.plans import comments
from tests.tables import comment_row, write_table


def test_author_replies_count_each_reply_once(spark, tmp_path):
    data = str(tmp_path)
    write_table(spark, data, "comment_dump", [
        comment_row("c1", "s", 1, "ann"), comment_row("c1", "s", 5, "ann"),
        comment_row("c2", "s", 1, "bob", parent_id="t1_c1"),
        comment_row("c2", "s", 2, "bob", parent_id="t1_c1"),
        comment_row("c3", "s", 1, "bob", parent_id="t1_c1"),
        comment_row("c4", "s", 1, "ann", parent_id="t1_c2"),
        comment_row("c5", "s", 1, "ann", parent_id="t1_gone")])
    found = sorted(tuple(r) for r in comments.author_replies(spark, data).collect())
    assert found == [("ann", "bob", 1), ("bob", "ann", 2)]
