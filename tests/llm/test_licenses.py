from __future__ import annotations

import hashlib
import re
import textwrap

from riskframe.frames import create_local_df
from riskframe.llm import licenses, queries
from riskframe.llm.license_texts import (
    MIT,
    RIGHTS_RESERVED,
    LICENSE_TEXTS,
    load_standard_texts,
)
from tests.llm import corpus


def test_full_license_texts_match_regardless_of_formatting(spark):
    bsd = re.sub(r"(?m)^\d\.", "*", LICENSE_TEXTS["BSD-3-Clause"]).replace(
        "HOLDER OR", "OWNER OR"
    )
    # The copyright holders are fictional.
    cases = {
        MIT: "MIT",
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019-2024 Nobody & Sons\r\n\r\n{MIT}\r\n": "MIT",
        textwrap.indent(
            textwrap.fill(MIT.upper().replace("SUBLICENSE", "SUB-LICENSE"), 19), " * "
        ): "MIT",
        f"© 2001 Someone\nAll rights reserved.\n\n{bsd}": "BSD-3-Clause",
        LICENSE_TEXTS["Apache-2.0"]
        .replace("License", "Licence")
        .replace("http:", "https:")
        .replace('"', "“"): "Apache-2.0",
        MIT.replace("without restriction", "with restriction"): None,
        f"{MIT} Except on Sundays.": None,
    }
    rows = corpus.collect_sorted_by_id(
        licenses.scan_licenses(corpus.table(spark, cases))
    )
    assert [(row.license_id, row.licenses) for row in rows] == [
        (license_id, [license_id] if license_id else [])
        for license_id in cases.values()
    ]


def test_notices_match_only_whole_paragraphs_or_lines(spark):
    texts = [
        f"Some code.\n\n{LICENSE_TEXTS['MPL-2.0']}\n\nMore code.\n# SPDX-License-Identifier: MIT",
        "A story.\nLicensed under CC BY-NC 4.0.\nAll rights reserved.\nAll rights reserved.",
        "This is not released under the MIT License.",
        "Copyright 2020 Nobody\n--",
        None,
    ]
    rows = corpus.collect_sorted_by_id(
        licenses.scan_licenses(corpus.table(spark, texts))
    )
    assert [row.licenses for row in rows] == [
        ["MIT", "MPL-2.0"],
        ["CC-BY-NC-4.0", RIGHTS_RESERVED],
        [],
        [],
        [],
    ]
    digest = hashlib.sha256(b"this is not released under the mit license").hexdigest()
    assert [row.digest for row in rows[2:]] == [digest, None, None] and not any(
        row.license_id for row in rows
    )


def test_recognizes_standard_license_files(spark):
    texts = load_standard_texts()
    cases = [*texts.items(), ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0])]
    rows = corpus.collect_sorted_by_id(
        licenses.scan_licenses(
            corpus.table(spark, (license_text for _, license_text in cases))
        )
    )
    assert [row.license_id for row in rows] == [license_id for license_id, _ in cases]
    assert {
        "CC0-1.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    } <= set(texts)


def test_detects_multi_paragraph_licenses_embedded_in_other_text(spark):
    wrapped = LICENSE_TEXTS["BSD-2-Clause"].replace(" HOLDER OR", "\nOWNER OR")
    cases = [
        *LICENSE_TEXTS.items(),
        ("BSD-2-Clause", wrapped),
        ("LGPL-3.0-only", load_standard_texts()["LGPL-3.0-only"]),
    ]
    texts = [
        f"An introduction.\n\n{license_text}\n\nAn ending." for _, license_text in cases
    ]
    texts += [
        f"first()\n{textwrap.indent(license_text, '# ')}\nlast()"
        for _, license_text in cases
    ]
    rows = corpus.collect_sorted_by_id(
        licenses.scan_licenses(corpus.table(spark, texts))
    )
    assert [(row.license_id, row.licenses) for row in rows] == [
        (None, [license_id]) for license_id, _ in cases
    ] * 2


def test_custom_catalog_handles_duplicate_and_missing_values(spark):
    catalog_rows = [
        ("B", "Do as you like."),
        ("A", "DO AS YOU LIKE"),
        ("C", None),
        ("D", "..."),
        (None, "Other terms"),
    ]
    catalog = create_local_df(spark, catalog_rows, "license_id string, text string")
    rows = corpus.collect_sorted_by_id(
        licenses.scan_licenses(
            corpus.table(spark, ["do, as you like", "", "other terms"]), catalog
        )
    )
    assert [row.license_id for row in rows] == ["A", None, None]


def test_plan_uses_broadcast_hash_join_without_python_udfs(spark, small_dir, capsys):
    queries.license_findings(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin [digest" in plan
        and "Python" not in plan
        and "Arrow" not in plan
    )
