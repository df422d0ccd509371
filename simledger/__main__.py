from simledger.cli import main

main()
