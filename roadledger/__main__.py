from roadledger.cli import main

main()
