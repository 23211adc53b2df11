"""Run as ``python -m claimloom.llm``."""

from claimloom.llm.cli import main

main()
