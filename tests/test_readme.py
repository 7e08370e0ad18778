import re
from pathlib import Path

from gaugecast.plans.catalog import all_jobs

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_documents_every_job():
    assert [name for name in all_jobs() if f"| `{name}` |" not in README] == []


def test_readme_example_runs(spark, tiny, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    namespace = {"spark": spark, "data_dir": tiny, "out": str(tmp_path)}
    exec(example, namespace)
    assert (
        namespace["scores"].where("valid_mse IS NOT NULL").count()
        == namespace["models"].count()
        > 0
    )
