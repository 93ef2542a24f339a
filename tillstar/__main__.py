from tillstar.cli import main

main()
