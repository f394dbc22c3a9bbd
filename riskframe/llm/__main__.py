"""Run a corpus job from the command line."""

from riskframe.llm.cli import main

if __name__ == "__main__":
    main()
