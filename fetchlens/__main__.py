from fetchlens.cli import main

main()
