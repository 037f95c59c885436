"""Run a corpus job with ``python -m tillsight.llm``."""

from tillsight import cli
from tillsight.llm import jobs

if __name__ == "__main__":
    cli.main(available=cli.discover_jobs(jobs))
