from contextlib import ExitStack

import pytest

from skyledger.session import ScopedSessionConf, clone_session

CHOSEN = "spark.sql.shuffle.partitions"
UNSET = "spark.sql.files.maxPartitionNum"


def test_overlapping_scopes_restore_session_conf_after_failure(spark):
    session = clone_session(spark, {CHOSEN: "3"})
    scoped_conf = ScopedSessionConf({CHOSEN: "5", UNSET: "7"})
    original_conf = session.conf.getAll
    first_scope = ExitStack()
    first_scope.enter_context(scoped_conf.to(session))
    with pytest.raises(InterruptedError), scoped_conf.to(session):
        first_scope.close()
        assert (session.conf.get(CHOSEN), session.conf.get(UNSET)) == ("5", "7")
        raise InterruptedError
    assert session.conf.getAll == original_conf and UNSET not in original_conf
