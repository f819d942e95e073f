"""Entry point for corpus jobs: ``python -m stockplan.llm JOB INPUT --out FOLDER``."""

from stockplan.cli import main

if __name__ == "__main__":
    main(job_modules=["llm.jobs"])
