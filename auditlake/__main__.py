"""Entry point for `python -m auditlake` and `spark-submit`."""

from auditlake.cli import main

if __name__ == "__main__":
    main()
