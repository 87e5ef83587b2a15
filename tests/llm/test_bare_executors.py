"""Executors need no copy of this package: tasks bring the functions that they run."""

import os
import subprocess
import sys

from conftest import data_dir

SCRIPT = """
import importlib, sys
sys.path.insert(0, sys.argv[1])
from textfold.session import local_session
spark = local_session(cores=4, shuffle_partitions=4)
try:
    spark.range(1).mapInPandas(lambda parts: __import__("textfold") and parts, "id long").collect()
except Exception as error:
    assert "No module named" in str(error)
else:
    raise SystemExit("the executors can import the package, so this shows nothing")
import corpus_pipeline
jobs = {"byte_pairs": "encoded_documents", "clusters": "clustered_embeddings", "decontamination": "contaminated_documents",
        "divergence": "document_divergence", "html_text": "page_texts", "licenses": "document_licenses",
        "neighbours": "nearest_embeddings", "packing": "packed_documents", "passages": "documents_without_passages",
        "personal_data": "document_personal_data", "quality": "document_quality", "simhash": "duplicate_documents",
        "suffixes": "documents_without_strings"}
for module, job in jobs.items():
    getattr(importlib.import_module(f"textfold.llm.{module}"), job)(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
corpus_pipeline.run(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
print("all ran")
"""


def test_every_operator_runs_without_the_package_on_executors(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    env["PYTHONPATH"] = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and os.path.abspath(p) != root)
    found = subprocess.run([sys.executable, "-c", SCRIPT, root, data_dir("sf0.001")], cwd=tmp_path, env=env,
                           capture_output=True, text=True, timeout=1200)
    assert "all ran" in found.stdout, found.stderr[-3000:]
