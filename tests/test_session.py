"""Session helpers: the shared folder, run folders and the settings the jobs rely on."""

from ticklab import session


def test_shared_folder_comes_from_the_session(spark):
    # Spark keeps checkpoints in a unique folder inside the configured one.
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert configured in session.shared_dir(spark)


def test_run_folders_are_new_each_time(spark):
    a, b = session.run_dir(spark, "x"), session.run_dir(spark, "x")
    assert a != b and a.startswith(session.shared_dir(spark))


def test_configure_is_idempotent_and_keeps_an_explicit_state_store(spark):
    key = session.STATE_STORE_KEY
    before = spark.conf.get(key, None)
    try:
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
        session.configure(spark)
        session.configure(spark)
        assert spark.conf.get(key).endswith("HDFSBackedStateStoreProvider")
        assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
