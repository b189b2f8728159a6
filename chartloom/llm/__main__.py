"""Run an operator on a corpus directory from a shell or through ``spark-submit``."""

from chartloom.cli import main
from chartloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
