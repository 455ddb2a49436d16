"""The command line runs consolidate, provision and ingest end to end."""

from __future__ import annotations

from docfold.__main__ import main


def test_consolidate_provision_ingest(spark, data_root, tmp_path, capsys):
    tables = str(data_root / "sf0.001")
    docs = str(tmp_path / "docs")
    sent = main(["consolidate", "--tables", tables, "--out", docs], spark)
    main(["provision", "--database", "cli_wh", "--location", str(tmp_path / "wh")], spark)
    loaded = main(["ingest", "--documents", docs, "--database", "cli_wh"], spark)
    assert sent[("documents", "customers")] == loaded[("loaded", "customers")]
    assert loaded[("documents", "customers")] == sent[("documents", "customers")]
    assert '"stage": "loaded"' in capsys.readouterr().out
