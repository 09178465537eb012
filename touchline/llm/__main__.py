"""Command-line entry point for the corpus jobs: ``python -m touchline.llm <job> <folder>``."""

from touchline.cli import main
from touchline.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
