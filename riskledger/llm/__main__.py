import sys

from riskledger.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
