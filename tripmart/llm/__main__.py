"""Run one training-data query over a folder of tables, or list them all: ``python -m tripmart.llm``."""

from tripmart.query import main

if __name__ == "__main__":
    main(packages=["llm"])
