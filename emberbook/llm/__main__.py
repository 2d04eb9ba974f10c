"""Command-line interface: ``python -m emberbook.llm <job> [options]``."""

from emberbook.cli import find_module_jobs, main
from emberbook.llm import jobs

if __name__ == "__main__":
    main(jobs=find_module_jobs(jobs))
