"""Run a corpus job from the command line: ``python -m railtally.llm JOB DATA_DIR``."""

from railtally import cli
from railtally.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.get_module_jobs(jobs))
