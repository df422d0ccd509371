from simledger.cli import main
from simledger.llm.queries import REPORTS

main(commands={report.__name__: report for report in REPORTS})
